-- quantities: required_qty
SELECT machine, order_id, material_id, item_no, required_qty, sequenced_at
FROM components JOIN schedules USING (machine, order_id)
WHERE required_qty > 0 AND sequenced_at IS NOT NULL
