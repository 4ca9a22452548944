-- uses: keep_first
-- quantities: on_hand_qty, inbound_qty, opening_balance
SELECT material_id, description, on_hand_qty, inbound_qty, opening_balance,
       row_number() OVER (ORDER BY inbound_qty DESC, material_id) AS rank_no
FROM keep_first
WHERE inbound_qty > 0
