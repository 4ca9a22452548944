-- uses: material_balance
-- quantities: to_produce_qty, substitute_surplus_qty
WITH strips AS (
  SELECT material_id, forming_die, thickness_mm, to_produce_qty, surplus_qty
  FROM available_stock JOIN material_balance USING (material_id)
  QUALIFY count(*) OVER (PARTITION BY material_id) = 1
      AND forming_die IS NOT NULL AND isfinite(thickness_mm) AND thickness_mm > 0
)
SELECT DISTINCT ON (short.material_id) short.* EXCLUDE (surplus_qty), spare.material_id AS substitute_id,
       spare.thickness_mm AS substitute_thickness_mm, spare.surplus_qty AS substitute_surplus_qty
FROM strips AS short
LEFT JOIN (SELECT * FROM strips WHERE surplus_qty > 0) AS spare
  ON spare.forming_die = short.forming_die
 AND spare.thickness_mm BETWEEN short.thickness_mm AND round(short.thickness_mm * 1.15, 12)
WHERE short.to_produce_qty > 0
ORDER BY short.material_id, spare.thickness_mm, spare.surplus_qty DESC, spare.material_id
