-- uses: join_order_dates
-- quantities: pending_qty, cumulative_demand
SELECT *, sum(pending_qty) OVER served AS cumulative_demand
FROM join_order_dates
WINDOW served AS (PARTITION BY material_id ORDER BY sequenced_at, order_id, description)
