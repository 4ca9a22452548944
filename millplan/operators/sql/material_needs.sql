-- uses: pending_demand
SELECT material_id, sum(pending_qty) AS pending_qty, count(DISTINCT order_id) AS order_count
FROM pending_demand
GROUP BY ALL
