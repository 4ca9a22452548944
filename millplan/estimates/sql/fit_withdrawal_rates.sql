-- uses: material_needs
-- quantities: pending_qty
WITH rates AS (
  SELECT material_id, count(*) AS finished_lines,
         sum(required_qty::DOUBLE * withdrawn_qty) / sum(required_qty::DOUBLE * required_qty) AS withdrawal_rate
  FROM components
  WHERE material_id IS NOT NULL AND required_qty >= 1 AND withdrawn_qty >= required_qty
  GROUP BY ALL
  HAVING finished_lines >= 3
)
SELECT rates.*, coalesce(need.pending_qty, 0) AS pending_qty,
       withdrawal_rate * coalesce(need.pending_qty, 0) AS expected_qty
FROM rates LEFT JOIN material_needs AS need USING (material_id)
