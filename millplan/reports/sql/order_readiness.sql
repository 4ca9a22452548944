-- uses: shortage_list
-- quantities: short_qty
WITH orders AS (
  SELECT order_id, sequenced_at, count(DISTINCT material_id) AS material_count FROM plan_with_inbound GROUP BY ALL
), lacks AS (
  SELECT order_id, material_id, sum(short_qty) AS qty FROM shortage_list GROUP BY ALL
)
SELECT order_id, sequenced_at, material_count, count(qty) AS short_materials, count(qty) = 0 AS ready,
       coalesce(sum(qty), 0) AS short_qty, first(material_id ORDER BY qty DESC, material_id) AS worst_material_id
FROM orders LEFT JOIN lacks USING (order_id)
GROUP BY ALL
