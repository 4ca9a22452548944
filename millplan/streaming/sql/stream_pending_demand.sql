-- uses: pending_demand
-- quantities: pending_qty
SELECT order_id, material_id, description, pending_qty, count(*) AS line_count
FROM pending_demand JOIN components USING (order_id, material_id, description)
WHERE required_qty >= 1
GROUP BY ALL
