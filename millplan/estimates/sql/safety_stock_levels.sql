-- uses: earliest_order_date, material_balance, other_materials, supply_terms
-- quantities: on_hand_qty, inbound_qty
WITH lines AS (
  SELECT material_id, (sequenced_at::DATE - DATE '2025-01-06') // 7 AS week, required_qty
  FROM components JOIN earliest_order_date USING (order_id)
  WHERE required_qty >= 1 AND sequenced_at >= '2025-01-06' AND sequenced_at < '2025-07-07'
), weeks AS (
  SELECT material_id, week, sum(required_qty)::DOUBLE AS qty
  FROM (FROM lines UNION ALL SELECT DISTINCT material_id, unnest(range(26)), 0 FROM lines)
  GROUP BY ALL
), demand AS (
  SELECT material_id, avg(qty) AS weekly_mean_qty, stddev_pop(qty) AS weekly_deviation_qty FROM weeks GROUP BY ALL
)
-- The factor is the 95% quantile of the standard normal distribution.
SELECT demand.*, coalesce(on_hand_qty, 0) AS on_hand_qty, coalesce(inbound_qty, 0) AS inbound_qty,
       coalesce(lead_days / 7, 2) AS lead_weeks,
       1.6448536269514722 * weekly_deviation_qty * sqrt(lead_weeks) AS safety_qty,
       lead_weeks * weekly_mean_qty + safety_qty AS reorder_point_qty,
       coalesce(opening_balance, 0) < reorder_point_qty AS reorder
FROM demand ANTI JOIN other_materials USING (material_id)
LEFT JOIN material_balance USING (material_id) LEFT JOIN supply_terms USING (material_id)
WHERE material_id IS NOT NULL
