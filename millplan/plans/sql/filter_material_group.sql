-- uses: typed_stock
-- quantities: on_hand_qty
SELECT * FROM typed_stock WHERE material_group = 'IN - FITA SLITTER'
