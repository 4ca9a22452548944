-- uses: plan_with_inbound
-- quantities: pending_qty, short_qty
SELECT CASE grouping(forming_die, thickness_mm) WHEN 0 THEN 'die_thickness' WHEN 1 THEN 'die' ELSE 'all' END AS grain,
       forming_die, thickness_mm, count(*) AS plan_rows, coalesce(sum(pending_qty), 0) AS pending_qty,
       count(*) FILTER (status = 'Programar') AS short_rows,
       count(DISTINCT material_id) FILTER (status = 'Programar') AS short_materials,
       coalesce(sum(least(pending_qty, -projected_balance)) FILTER (status = 'Programar'), 0) AS short_qty
FROM plan_with_inbound
GROUP BY ROLLUP (forming_die, thickness_mm)
