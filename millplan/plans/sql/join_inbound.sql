-- uses: plan_with_inbound
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance
SELECT material_id, order_id, description, pending_qty, sequenced_at,
       on_hand_qty, forming_die, thickness_mm, inbound_qty, opening_balance
FROM plan_with_inbound
