-- uses: weekly_balances
-- quantities: closing_balance, promisable_qty
SELECT material_id, this.week_start, this.closing_balance, greatest(min(later.closing_balance), 0) AS promisable_qty
FROM weekly_balances AS this JOIN weekly_balances AS later USING (material_id)
WHERE later.week_start >= this.week_start
GROUP BY ALL
