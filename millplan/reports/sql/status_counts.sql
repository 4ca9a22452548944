-- uses: plan_with_inbound
SELECT status, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, status) AS rank_no
FROM plan_with_inbound
GROUP BY status
