-- uses: plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT * FROM plan_with_inbound QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY cumulative_demand) = 1
