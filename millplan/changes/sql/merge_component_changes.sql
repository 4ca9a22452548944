-- quantities: required_qty, withdrawn_qty
WITH newest AS (
  SELECT * EXCLUDE (change_id, arrived_at)
  FROM component_changes
  WHERE order_id IS NOT NULL AND item_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY machine, order_id, item_no ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (removed) FROM newest WHERE NOT removed
UNION ALL
SELECT *, NULL FROM components ANTI JOIN newest USING (machine, order_id, item_no)
