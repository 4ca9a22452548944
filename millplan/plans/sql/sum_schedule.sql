-- quantities: scheduled_qty
SELECT order_id, sequenced_at, coalesce(sum(scheduled_qty), 0) AS scheduled_qty
FROM schedules
WHERE order_id IS NOT NULL AND sequenced_at IS NOT NULL
GROUP BY ALL
