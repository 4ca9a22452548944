-- uses: stocked_demand
-- quantities: required_qty, on_hand_qty, cumulative_demand, projected_balance
SELECT order_id, material_id, description, thickness_mm, forming_die, sequenced_at,
       gross_qty AS required_qty, on_hand_qty,
       sum(gross_qty) OVER served AS cumulative_demand,
       on_hand_qty - cumulative_demand AS projected_balance,
       if(projected_balance >= 0, 'Atende', 'Não Atende') AS status
FROM stocked_demand
WINDOW served AS (
  PARTITION BY material_id ORDER BY sequenced_at, order_id, description, on_hand_qty, forming_die, thickness_mm
  ROWS UNBOUNDED PRECEDING
)
