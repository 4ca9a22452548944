WITH lines AS (
  SELECT order_id, count(*) AS line_count, list_sort(list(DISTINCT machine)) AS machines FROM components GROUP BY ALL
), slots AS (
  SELECT order_id, count(*) AS slot_count, list_sort(list(DISTINCT machine)) AS machines, min(sequenced_at) AS start
  FROM schedules
  GROUP BY ALL
)
SELECT order_id,
       CASE WHEN slot_count IS NULL THEN 'not_scheduled'
            WHEN line_count IS NULL THEN 'no_components'
            WHEN start IS NULL THEN 'undated'
            WHEN lines.machines <> slots.machines THEN 'machine_mismatch' END AS finding,
       coalesce(line_count, 0) AS component_rows, coalesce(slot_count, 0) AS schedule_rows
FROM lines FULL JOIN slots USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
