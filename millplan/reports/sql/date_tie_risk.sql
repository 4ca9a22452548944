-- uses: join_order_dates, material_balance
-- quantities: tied_qty, available_qty
WITH ties AS (
  SELECT material_id, sequenced_at, count(*) AS tied_rows, sum(pending_qty) AS tied_qty, min(pending_qty) AS smallest
  FROM join_order_dates
  GROUP BY ALL
)
SELECT material_id, sequenced_at, tied_rows, tied_qty,
       opening_balance + tied_qty - sum(tied_qty) OVER (PARTITION BY material_id ORDER BY sequenced_at) AS available_qty
FROM ties JOIN material_balance USING (material_id)
QUALIFY available_qty >= smallest AND available_qty < tied_qty
