-- uses: typed_stock
-- quantities: on_hand_qty
SELECT material_id, on_hand_raw, coalesce(on_hand_qty, 0) AS on_hand_qty FROM typed_stock
