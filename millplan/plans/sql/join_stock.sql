-- uses: stocked_demand
-- quantities: pending_qty, on_hand_qty
SELECT material_id, order_id, description, floored_qty AS pending_qty, sequenced_at,
       on_hand_qty, forming_die, thickness_mm
FROM stocked_demand
WHERE floored_qty > 0
