-- uses: open_supply
-- quantities: inbound_qty
SELECT *, row_number() OVER (ORDER BY inbound_qty DESC, material_id) AS rank_no FROM open_supply
