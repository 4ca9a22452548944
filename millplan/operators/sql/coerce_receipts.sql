-- uses: parsed_quantities, parsed_times
-- quantities: ordered_qty, delivered_qty
SELECT material_id, order_id, ordered.qty AS ordered_qty, delivered.qty AS delivered_qty, due_at
FROM receipts
LEFT JOIN parsed_quantities AS ordered ON ordered.raw = ordered_raw
LEFT JOIN parsed_quantities AS delivered ON delivered.raw = delivered_raw
LEFT JOIN parsed_times ON parsed_times.raw = due_raw
