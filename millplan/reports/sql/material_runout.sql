-- uses: filter_shortages
-- quantities: lowest_balance
WITH firsts AS (
  SELECT DISTINCT ON (material_id) material_id, order_id AS first_short_order_id, sequenced_at AS runs_out_at
  FROM filter_shortages
  ORDER BY material_id, cumulative_demand
), counts AS (
  SELECT material_id, count(*) FILTER (status = 'Ok') AS covered_rows,
         count(*) FILTER (status = 'Programar') AS short_rows, min(projected_balance) AS lowest_balance
  FROM plan_with_inbound
  GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY runs_out_at, lowest_balance, material_id) AS rank_no
FROM firsts JOIN counts USING (material_id)
