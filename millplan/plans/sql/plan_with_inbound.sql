-- uses: plan_on_hand, open_supply
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT order_id, material_id, description, thickness_mm, forming_die, sequenced_at, pending_qty, on_hand_qty,
       coalesce(open_supply.inbound_qty, 0) AS inbound_qty,
       on_hand_qty + coalesce(open_supply.inbound_qty, 0) AS opening_balance,
       cumulative_demand,
       opening_balance - cumulative_demand AS projected_balance,
       if(opening_balance >= cumulative_demand, 'Ok', 'Programar') AS status
FROM plan_on_hand LEFT JOIN open_supply USING (material_id)
