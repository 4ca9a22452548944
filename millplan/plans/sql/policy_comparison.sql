-- uses: plan_gross, plan_signed, plan_on_hand, plan_with_inbound
WITH verdicts AS (
  SELECT 'gross' AS rule, order_id, material_id, description, projected_balance FROM plan_gross
  UNION ALL SELECT 'signed', order_id, material_id, description, projected_balance FROM plan_signed
  UNION ALL SELECT 'on_hand', order_id, material_id, description, projected_balance FROM plan_on_hand
  UNION ALL SELECT 'inbound', order_id, material_id, description, projected_balance FROM plan_with_inbound
), states AS (
  SELECT order_id, material_id, description,
         coalesce(max(state) FILTER (rule = 'gross'), 'absent') AS gross_state,
         coalesce(max(state) FILTER (rule = 'signed'), 'absent') AS signed_state,
         coalesce(max(state) FILTER (rule = 'on_hand'), 'absent') AS on_hand_state,
         coalesce(max(state) FILTER (rule = 'inbound'), 'absent') AS inbound_state
  FROM (SELECT *, if(projected_balance < 0, 'short', 'covered') AS state FROM verdicts)
  GROUP BY ALL
)
SELECT gross_state, signed_state, on_hand_state, inbound_state,
       count(*) AS demand_count, count(DISTINCT material_id) AS material_count
FROM states
GROUP BY ALL
