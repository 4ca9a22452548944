-- uses: material_needs, available_stock, open_supply
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, to_produce_qty, surplus_qty
WITH totals AS (
  SELECT material_id, coalesce(pending_qty, 0) AS pending_qty, coalesce(on_hand_qty, 0) AS on_hand_qty,
         coalesce(inbound_qty, 0) AS inbound_qty
  FROM material_needs
  FULL JOIN (SELECT material_id, sum(on_hand_qty) AS on_hand_qty FROM available_stock GROUP BY ALL) USING (material_id)
  FULL JOIN open_supply USING (material_id)
)
SELECT *, on_hand_qty + inbound_qty AS opening_balance,
       greatest(pending_qty - opening_balance, 0) AS to_produce_qty,
       greatest(opening_balance - pending_qty, 0) AS surplus_qty
FROM totals
WHERE material_id IS NOT NULL
