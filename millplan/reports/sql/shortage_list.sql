-- uses: plan_with_inbound
-- quantities: pending_qty, projected_balance, short_qty
SELECT order_id, material_id, description, thickness_mm, forming_die, sequenced_at, pending_qty, projected_balance,
       least(pending_qty, -projected_balance) AS short_qty
FROM plan_with_inbound
WHERE status = 'Programar'
