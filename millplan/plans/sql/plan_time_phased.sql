-- uses: plan_on_hand, subtract_quantities
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
WITH supplied AS (
  SELECT *, (
    SELECT coalesce(sum(open_qty), 0)
    FROM subtract_quantities AS receipt
    WHERE receipt.material_id = need.material_id AND coalesce(due_at <= sequenced_at, true)
  ) AS inbound_qty
  FROM plan_on_hand AS need
)
SELECT order_id, material_id, description, thickness_mm, forming_die, sequenced_at, pending_qty, on_hand_qty,
       inbound_qty, on_hand_qty + inbound_qty AS opening_balance, cumulative_demand,
       opening_balance - cumulative_demand AS projected_balance,
       if(opening_balance >= cumulative_demand, 'Ok', 'Programar') AS status
FROM supplied
