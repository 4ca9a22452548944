-- uses: material_needs, available_stock
-- quantities: pending_qty, ignored_stock_qty
SELECT need.material_id,
       CASE WHEN count(filed.material_id) = 0 THEN 'no_stock_row'
            WHEN bool_or(regexp_replace(material_group, '[^A-Za-z]', '', 'g') ILIKE 'INFITASLITTER')
              THEN 'misspelt_group'
            ELSE 'other_group' END AS reason,
       pending_qty, order_count, coalesce(sum(filed.on_hand_qty), 0) AS ignored_stock_qty
FROM material_needs AS need
ANTI JOIN available_stock USING (material_id)
LEFT JOIN typed_stock AS filed ON filed.material_id = need.material_id
GROUP BY ALL
