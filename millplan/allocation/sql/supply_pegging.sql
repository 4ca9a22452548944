-- uses: order_needs, subtract_quantities, material_balance
-- quantities: pegged_qty
WITH needs AS (
  SELECT *, sum(pending_qty) OVER (PARTITION BY material_id ORDER BY sequenced_at, order_id) AS need_end
  FROM order_needs
), deliveries AS (
  SELECT material_id, order_id, due_at, sum(open_qty) AS qty FROM subtract_quantities GROUP BY ALL HAVING qty > 0
), lots AS (
  SELECT material_id, row_number() OVER arriving AS lot_no, order_id AS supply_order_id, due_at,
         on_hand_qty + sum(qty) OVER arriving - qty AS lot_start, on_hand_qty + sum(qty) OVER arriving AS lot_end
  FROM deliveries JOIN material_balance USING (material_id)
  WINDOW arriving AS (PARTITION BY material_id ORDER BY due_at NULLS FIRST, order_id NULLS FIRST)
  UNION ALL SELECT material_id, 0, NULL, NULL, 0, on_hand_qty FROM material_balance
  UNION ALL SELECT material_id, -1, NULL, NULL, opening_balance, pending_qty FROM material_balance
)
SELECT material_id, order_id, lot_no, supply_order_id, due_at,
       least(need_end, lot_end) - greatest(need_end - pending_qty, lot_start) AS pegged_qty
FROM needs JOIN lots USING (material_id)
WHERE pegged_qty > 0
