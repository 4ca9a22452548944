SELECT order_id, min(sequenced_at) AS sequenced_at FROM schedules WHERE order_id IS NOT NULL GROUP BY ALL
