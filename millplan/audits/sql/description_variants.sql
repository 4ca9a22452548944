WITH spelt AS (
  SELECT * FROM components WHERE material_id IS NOT NULL AND description IS NOT NULL
), usual AS (
  SELECT DISTINCT ON (material_id) material_id, description AS usual_description
  FROM (SELECT material_id, description, count(*) AS lines FROM spelt GROUP BY ALL)
  ORDER BY material_id, lines DESC, description
), split AS (
  SELECT material_id, order_id, order_id AS split_order FROM spelt GROUP BY ALL HAVING count(DISTINCT description) > 1
)
SELECT material_id, count(DISTINCT description) AS spellings, usual_description,
       count(*) FILTER (description <> usual_description) AS other_lines, count(DISTINCT split_order) AS split_orders
FROM spelt JOIN usual USING (material_id) LEFT JOIN split USING (material_id, order_id)
GROUP BY ALL
HAVING spellings > 1
