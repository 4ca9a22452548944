WITH expected AS (
  SELECT plant_id, run_at, unnest((SELECT list(file_name) FROM export_manifest)) AS file_name
  FROM (SELECT DISTINCT plant_id, run_at FROM export_files)
), sizes AS (
  SELECT plant_id, run_at, file_name, max(octet_length(file_bytes)) AS size FROM export_files GROUP BY ALL
)
SELECT plant_id, run_at, file_name, list_no, if(size IS NULL, 'absent', 'empty') AS reason,
       count(*) OVER (PARTITION BY plant_id, run_at) AS missing_count
FROM expected JOIN export_manifest USING (file_name) LEFT JOIN sizes USING (plant_id, run_at, file_name)
WHERE coalesce(size, 0) = 0
