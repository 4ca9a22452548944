-- uses: plan_with_inbound
SELECT count(*) AS plan_rows, count(DISTINCT material_id) AS material_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (status = 'Programar') AS short_rows,
       count(DISTINCT material_id) FILTER (status = 'Programar') AS short_materials
FROM plan_with_inbound
