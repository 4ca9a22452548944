-- uses: sum_schedule
-- quantities: scheduled_qty
SELECT * FROM sum_schedule WHERE scheduled_qty > 1
