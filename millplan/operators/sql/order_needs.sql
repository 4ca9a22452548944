-- uses: pending_demand, earliest_order_date
SELECT order_id, material_id, sequenced_at, sum(pending_qty) AS pending_qty
FROM pending_demand LEFT JOIN earliest_order_date USING (order_id)
GROUP BY ALL
