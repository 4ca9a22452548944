-- uses: available_stock, material_needs
-- quantities: min_on_hand, max_on_hand, pending_qty, false_demand_qty
SELECT material_id, count(*) AS stock_rows, count(DISTINCT (on_hand_qty, forming_die, thickness_mm)) AS distinct_rows,
       min(on_hand_qty) AS min_on_hand, max(on_hand_qty) AS max_on_hand,
       coalesce(max(need.pending_qty), 0) AS pending_qty,
       coalesce(sum(need.pending_qty) - max(need.pending_qty), 0) AS false_demand_qty
FROM available_stock LEFT JOIN material_needs AS need USING (material_id)
WHERE material_id IS NOT NULL
GROUP BY ALL
HAVING stock_rows > 1
