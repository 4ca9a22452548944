-- uses: typed_stock
-- quantities: on_hand_qty
SELECT material_id, on_hand_qty, material_group, forming_die, thickness_mm FROM typed_stock
