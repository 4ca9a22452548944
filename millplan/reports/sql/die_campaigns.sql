-- uses: plan_with_inbound
WITH dies AS (
  SELECT order_id, bool_or(status = 'Programar') AS short,
         first(forming_die ORDER BY pending_qty DESC, forming_die) FILTER (forming_die IS NOT NULL) AS die
  FROM plan_with_inbound
  GROUP BY ALL
), line_up AS (
  SELECT *, die IS DISTINCT FROM lag(die) OVER (PARTITION BY machine ORDER BY start, order_id) AS die_changes
  FROM (SELECT machine, order_id, min(sequenced_at) AS start FROM schedules GROUP BY ALL) JOIN dies USING (order_id)
  WHERE start IS NOT NULL AND die IS NOT NULL
), campaigns AS (
  SELECT *, count(*) FILTER (die_changes) OVER (PARTITION BY machine ORDER BY start, order_id) AS campaign_no
  FROM line_up
)
SELECT machine, campaign_no, die AS forming_die, min(start) AS starts_at, max(start) AS ends_at,
       count(*) AS order_count, count(*) FILTER (short) AS short_orders
FROM campaigns
GROUP BY ALL
