-- uses: plan_with_inbound
-- quantities: projected_balance
SELECT order_id, material_id, description, projected_balance, status FROM plan_with_inbound
