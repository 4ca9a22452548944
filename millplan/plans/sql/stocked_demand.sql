-- uses: demand_totals, earliest_order_date, available_stock
SELECT * REPLACE (coalesce(on_hand_qty, 0) AS on_hand_qty)
FROM demand_totals
LEFT JOIN earliest_order_date USING (order_id)
LEFT JOIN available_stock USING (material_id)
