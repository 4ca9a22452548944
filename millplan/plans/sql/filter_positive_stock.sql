-- uses: available_stock
-- quantities: on_hand_qty
SELECT * FROM available_stock WHERE on_hand_qty > 0
