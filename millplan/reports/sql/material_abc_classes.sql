-- uses: material_needs
-- quantities: pending_qty
WITH ranked AS (
  SELECT *, row_number() OVER downwards AS rank_no, sum(pending_qty) OVER downwards AS up_to,
         sum(pending_qty) OVER () AS total
  FROM material_needs
  WINDOW downwards AS (ORDER BY pending_qty DESC, material_id)
)
SELECT material_id, pending_qty, rank_no, up_to::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN up_to - pending_qty < 0.8 * total THEN 'A'
            WHEN up_to - pending_qty < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
