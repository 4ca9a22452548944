-- uses: typed_stock
-- quantities: on_hand_qty
SELECT material_id, on_hand_raw, on_hand_qty FROM typed_stock
