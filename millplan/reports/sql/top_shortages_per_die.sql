-- uses: shortage_list
-- quantities: short_qty
SELECT forming_die,
       (row_number() OVER (PARTITION BY forming_die ORDER BY sum(short_qty) DESC, material_id))::INTEGER AS rank_no,
       material_id, sum(short_qty) AS short_qty, count(DISTINCT order_id) AS order_count, min(sequenced_at) AS needed_at
FROM shortage_list
GROUP BY forming_die, material_id
QUALIFY rank_no <= 10
