-- uses: plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT * FROM plan_with_inbound WHERE inbound_qty > 0
