-- uses: plan_with_inbound, order_needs
-- quantities: pending_qty, remaining_qty
WITH verdicts AS (
  SELECT order_id, material_id, max(status) AS status FROM plan_with_inbound GROUP BY ALL
), newest AS (
  SELECT component_changes.*
  FROM component_changes JOIN earliest_order_date USING (order_id)
  WHERE item_no IS NOT NULL AND changed_at::DATE <= sequenced_at::DATE
  QUALIFY row_number() OVER (PARTITION BY machine, order_id, item_no ORDER BY changed_at DESC, change_id DESC) = 1
), later_lines AS (
  FROM newest WHERE NOT removed
  UNION ALL BY NAME
  FROM components ANTI JOIN newest USING (machine, order_id, item_no)
), later AS (
  SELECT order_id, material_id, bool_or(withdrawn_qty >= required_qty) AS served,
         sum(required_qty - withdrawn_qty) FILTER (required_qty > withdrawn_qty AND description IS NOT NULL) AS qty
  FROM later_lines
  WHERE required_qty >= 1
  GROUP BY ALL
), needs AS (
  SELECT *, coalesce(sequenced_at::DATE - DATE '2025-03-03' BETWEEN 0 AND 55, false) AS observed FROM order_needs
)
SELECT order_id, material_id, sequenced_at, status, pending_qty, if(observed, coalesce(qty, 0), NULL) AS remaining_qty,
       CASE WHEN NOT observed THEN 'unobserved' WHEN qty > 0 THEN 'waiting'
            WHEN served THEN 'served' ELSE 'vanished' END AS outcome
FROM needs JOIN verdicts USING (order_id, material_id) LEFT JOIN later USING (order_id, material_id)
