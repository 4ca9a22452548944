-- uses: stocked_demand
-- quantities: pending_qty, on_hand_qty, cumulative_demand, projected_balance
SELECT order_id, material_id, description, thickness_mm, forming_die, sequenced_at,
       floored_qty AS pending_qty, on_hand_qty,
       sum(floored_qty) OVER served AS cumulative_demand,
       on_hand_qty - cumulative_demand AS projected_balance,
       if(projected_balance >= 0, 'Ok', 'Programar') AS status
FROM stocked_demand
WHERE floored_qty > 0
WINDOW served AS (
  PARTITION BY material_id ORDER BY sequenced_at, order_id, description, on_hand_qty, forming_die, thickness_mm
  ROWS UNBOUNDED PRECEDING
)
