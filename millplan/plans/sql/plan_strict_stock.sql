-- uses: plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
SELECT *
FROM plan_with_inbound
ANTI JOIN (SELECT material_id FROM available_stock GROUP BY ALL HAVING count(*) > 1) USING (material_id)
