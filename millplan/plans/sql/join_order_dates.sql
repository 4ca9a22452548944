-- uses: pending_demand, earliest_order_date
-- quantities: pending_qty
SELECT * FROM pending_demand LEFT JOIN earliest_order_date USING (order_id)
