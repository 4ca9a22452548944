-- uses: supply_pegging, other_materials
WITH orders AS (
  SELECT order_id, sequenced_at, min(lot_no) >= 0 AS covered, max(due_at) AS ready_at
  FROM supply_pegging ANTI JOIN other_materials USING (material_id) LEFT JOIN earliest_order_date USING (order_id)
  GROUP BY ALL
)
SELECT order_id, sequenced_at,
       CASE WHEN NOT covered THEN 'uncovered' WHEN sequenced_at IS NULL THEN 'unscheduled'
            WHEN ready_at > sequenced_at THEN 'late' ELSE 'on_time' END AS outlook,
       if(covered, greatest(sequenced_at, ready_at), NULL) AS promised_at,
       (promised_at::DATE - sequenced_at::DATE)::INTEGER AS delay_days
FROM orders
