-- uses: material_links, material_needs
-- quantities: product_pending_qty
WITH RECURSIVE paths (input_id, product_id, step_count) USING KEY (input_id, product_id) AS (
  SELECT input_id, product_id, 1 FROM material_links
  UNION ALL
  SELECT DISTINCT link.input_id, paths.product_id, paths.step_count + 1
  FROM paths
  JOIN material_links AS link ON link.product_id = paths.input_id
  ANTI JOIN recurring.paths AS known ON known.input_id = link.input_id AND known.product_id = paths.product_id
)
SELECT paths.*, coalesce(pending_qty, 0) AS product_pending_qty
FROM paths LEFT JOIN material_needs ON material_id = product_id
WHERE input_id <> product_id
