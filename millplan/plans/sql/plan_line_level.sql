-- uses: join_machine_schedule, filter_positive_stock
-- quantities: required_qty, on_hand_qty, cumulative_demand, projected_balance
SELECT line.material_id, description, thickness_mm, forming_die, sequenced_at, required_qty, on_hand_qty,
       if(line.material_id IS NULL, NULL, sum(required_qty) OVER served) AS cumulative_demand,
       on_hand_qty - cumulative_demand AS projected_balance,
       if(projected_balance >= 0, 'Atende', 'Não Atende') AS status
FROM join_machine_schedule AS line
LEFT JOIN filter_positive_stock AS held ON line.material_id IS NOT DISTINCT FROM held.material_id
WHERE required_qty > 0 AND sequenced_at IS NOT NULL
WINDOW served AS (
  PARTITION BY line.material_id
  ORDER BY sequenced_at, order_id, description, item_no, required_qty, on_hand_qty, forming_die, thickness_mm
  ROWS UNBOUNDED PRECEDING
)
