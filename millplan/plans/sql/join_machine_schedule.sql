-- quantities: required_qty, withdrawn_qty
SELECT line.*, sequenced_at
FROM components AS line
LEFT JOIN schedules AS slot ON line.machine = slot.machine AND line.order_id IS NOT DISTINCT FROM slot.order_id
