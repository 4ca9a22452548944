WITH exported AS (
  SELECT machine, order_id, item_no, max(withdrawn_qty) AS exported_qty FROM components GROUP BY ALL
)
SELECT material_id, changed_at, withdrawn_qty - coalesce(lag(withdrawn_qty) OVER line, exported_qty, 0) AS movement
FROM (SELECT DISTINCT * FROM component_changes) LEFT JOIN exported USING (machine, order_id, item_no)
WHERE NOT removed AND order_id IS NOT NULL AND item_no IS NOT NULL
  AND material_id IS NOT NULL AND withdrawn_qty IS NOT NULL
WINDOW line AS (PARTITION BY machine, order_id, item_no ORDER BY changed_at, change_id)
