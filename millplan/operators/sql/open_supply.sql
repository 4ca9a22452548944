-- uses: subtract_quantities
-- quantities: inbound_qty
SELECT material_id, sum(open_qty) AS inbound_qty
FROM subtract_quantities
WHERE material_id IS NOT NULL
GROUP BY ALL
