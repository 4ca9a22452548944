-- uses: order_needs, material_balance, other_materials, supply_terms
-- quantities: order_qty, spare_qty
WITH weeks AS (
  SELECT material_id, date_trunc('week', sequenced_at)::DATE AS due_on, sum(pending_qty) AS needed
  FROM order_needs ANTI JOIN other_materials USING (material_id)
  GROUP BY ALL
), totals AS (
  SELECT material_id, due_on, coalesce(lead_days, 7) AS lead, coalesce(lot_size, 500) AS lot,
         greatest(sum(needed) OVER (PARTITION BY material_id ORDER BY due_on) - opening_balance, 0) AS short_so_far,
         (((short_so_far + lot) * 1000 - 1)::HUGEINT // (lot * 1000)::HUGEINT) * lot AS ordered_so_far
  FROM weeks JOIN material_balance USING (material_id) LEFT JOIN supply_terms USING (material_id)
)
SELECT material_id, due_on - lead AS start_on, due_on,
       ordered_so_far - lag(ordered_so_far, 1, 0) OVER (PARTITION BY material_id ORDER BY due_on) AS order_qty,
       ordered_so_far - short_so_far AS spare_qty
FROM totals
QUALIFY order_qty > 0
