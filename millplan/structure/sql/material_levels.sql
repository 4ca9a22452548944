-- uses: material_links
WITH RECURSIVE reach (origin, material_id) AS (
  SELECT product_id, input_id FROM material_links
  UNION SELECT origin, input_id FROM reach JOIN material_links ON product_id = material_id
), tainted AS (
  SELECT material_id FROM reach WHERE origin IN (SELECT origin FROM reach WHERE origin = material_id)
), paths (material_id, steps) AS (
  SELECT DISTINCT product_id, 0 FROM material_links WHERE product_id NOT IN (FROM tainted)
  UNION
  SELECT input_id, steps + 1
  FROM paths JOIN material_links ON product_id = material_id
  WHERE input_id NOT IN (FROM tainted)
)
SELECT material_id, max(steps) AS chain_level, false AS looped FROM paths GROUP BY material_id
UNION SELECT material_id, NULL, true FROM tainted
