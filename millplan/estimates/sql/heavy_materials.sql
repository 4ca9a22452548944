SELECT machine, material_id, count(*) AS lines_estimate,
       (sum(count(*)) OVER (PARTITION BY machine))::BIGINT AS machine_lines
FROM components
WHERE material_id IS NOT NULL AND required_qty >= 1
GROUP BY machine, material_id
QUALIFY lines_estimate * 100 >= machine_lines
