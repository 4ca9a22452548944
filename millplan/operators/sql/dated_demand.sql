-- uses: filter_group_total
-- quantities: required_qty
SELECT order_id, material_id, description, sum(required_qty) AS required_qty, sequenced_at
FROM components
LEFT JOIN (SELECT order_id, min(sequenced_at) AS sequenced_at FROM filter_group_total GROUP BY ALL) USING (order_id)
WHERE required_qty > 1 AND order_id IS NOT NULL AND material_id IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
