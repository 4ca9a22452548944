WITH newest AS (
  SELECT * EXCLUDE (update_id, arrived_at)
  FROM stock_updates
  WHERE material_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY exported_at DESC, update_id DESC) = 1
)
SELECT * REPLACE (if(isnan(thickness_mm), NULL, thickness_mm) AS thickness_mm)
FROM (SELECT * FROM newest UNION ALL SELECT *, NULL FROM stock ANTI JOIN newest USING (material_id))
