-- uses: supply_pegging
-- quantities: inbound_qty, needed_qty
WITH lots AS (
  SELECT material_id, supply_order_id, due_at, sum(open_qty) AS inbound_qty,
         coalesce(sum(pegged_qty), 0) AS needed_qty, min(sequenced_at) AS needed_at
  FROM (
    SELECT material_id, order_id AS supply_order_id, due_at, open_qty FROM subtract_quantities
    UNION ALL BY NAME
    SELECT * FROM supply_pegging LEFT JOIN earliest_order_date USING (order_id) WHERE lot_no > 0
  )
  GROUP BY ALL
)
SELECT *, CASE WHEN needed_qty = 0 THEN 'cancel'
               WHEN due_at > needed_at THEN 'expedite'
               WHEN needed_at::DATE > due_at::DATE + 14 THEN 'defer'
               ELSE 'keep' END AS action
FROM lots
WHERE material_id IS NOT NULL AND inbound_qty > 0
