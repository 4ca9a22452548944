-- uses: typed_stock
-- quantities: on_hand_qty
SELECT material_id, coalesce(on_hand_qty, 0) AS on_hand_qty, forming_die, thickness_mm
FROM typed_stock
WHERE material_group = 'IN - FITA SLITTER'
