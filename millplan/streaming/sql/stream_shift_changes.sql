SELECT machine, time_bucket(INTERVAL 8 HOUR, changed_at, TIMESTAMP '2000-01-01 06:00:00') AS shift_start,
       count(*) FILTER (NOT late) AS change_count, count(*) FILTER (removed AND NOT late) AS removals,
       count(DISTINCT order_id) FILTER (NOT late) AS order_count, count(*) FILTER (late) AS late_changes
FROM (SELECT DISTINCT *, arrived_at > changed_at + INTERVAL 24 HOUR AS late FROM component_changes)
GROUP BY ALL
