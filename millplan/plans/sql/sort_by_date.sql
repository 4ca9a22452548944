-- uses: plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT row_number() OVER (ORDER BY sequenced_at, order_id, material_id, cumulative_demand) AS row_no, *
FROM plan_with_inbound
