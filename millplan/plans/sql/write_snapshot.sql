-- uses: plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT '20250303_063000' AS run_id, * FROM plan_with_inbound
