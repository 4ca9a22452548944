-- uses: shortage_list
WITH days AS (
  SELECT machine, sequenced_at::DATE AS work_date, count(DISTINCT order_id) AS order_count,
         count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM shortage_list)) AS short_orders
  FROM schedules
  WHERE order_id IS NOT NULL AND sequenced_at IS NOT NULL
  GROUP BY machine, work_date
)
SELECT today.*, sum(ahead.short_orders)::BIGINT AS short_orders_7d
FROM days AS today
JOIN days AS ahead ON ahead.machine = today.machine AND ahead.work_date BETWEEN today.work_date AND today.work_date + 6
GROUP BY ALL
