-- uses: upsert_stock as stock, merge_component_changes as components, plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT * FROM plan_with_inbound
