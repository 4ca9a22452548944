-- quantities: required_qty
SELECT machine,
       CASE WHEN required_qty IS NULL THEN 'no_required'
            WHEN required_qty < 1 THEN 'below_one'
            WHEN order_id IS NULL THEN 'no_order'
            WHEN material_id IS NULL THEN 'no_material'
            WHEN description IS NULL THEN 'no_description'
            WHEN withdrawn_qty IS NULL THEN 'no_withdrawn'
            WHEN withdrawn_qty > required_qty THEN 'over_withdrawn'
            WHEN withdrawn_qty = required_qty THEN 'fully_withdrawn'
            ELSE 'pending' END AS outcome,
       count(*) AS line_count, coalesce(sum(required_qty), 0) AS required_qty
FROM components
GROUP BY ALL
