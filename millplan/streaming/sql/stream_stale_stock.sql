WITH sightings AS (
  SELECT material_id, exported_at AS last_seen_at,
         lead(exported_at) OVER (PARTITION BY material_id ORDER BY exported_at) AS next_seen_at,
         coalesce(next_seen_at, max(exported_at) OVER ()) AS silent_until
  FROM (SELECT DISTINCT material_id, exported_at FROM stock_updates)
)
SELECT material_id, last_seen_at, next_seen_at, date_sub('hour', last_seen_at, silent_until) AS silent_hours
FROM sightings
WHERE material_id IS NOT NULL AND silent_until > last_seen_at + INTERVAL 168 HOUR
