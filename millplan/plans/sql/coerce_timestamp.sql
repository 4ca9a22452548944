-- uses: parsed_times
SELECT material_id, order_id, due_raw, due_at FROM receipts LEFT JOIN parsed_times ON raw = due_raw
