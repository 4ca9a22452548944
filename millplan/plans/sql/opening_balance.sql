-- uses: available_stock, open_supply
-- quantities: opening_balance
SELECT material_id, coalesce(sum(on_hand_qty), 0) + coalesce(max(inbound_qty), 0) AS opening_balance,
       count(on_hand_qty) AS stock_rows
FROM available_stock FULL JOIN open_supply USING (material_id)
WHERE material_id IS NOT NULL
GROUP BY ALL
