-- uses: order_needs, material_balance
SELECT order_id, material_id,
       sum(order_needs.pending_qty) OVER (PARTITION BY material_id ORDER BY sequenced_at NULLS LAST, order_id)
         - opening_balance AS gap
FROM order_needs JOIN material_balance USING (material_id) SEMI JOIN available_stock USING (material_id)
QUALIFY gap > 0
