-- quantities: scheduled_qty
SELECT * FROM schedules WHERE sequenced_at IS NOT NULL
