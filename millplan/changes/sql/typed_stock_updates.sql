-- uses: parsed_quantities
SELECT DISTINCT update_id, material_id, exported_at, coalesce(qty, 0) AS on_hand_qty, material_group, forming_die,
       if(isnan(thickness_mm), NULL, thickness_mm) AS thickness_mm
FROM stock_updates LEFT JOIN parsed_quantities ON raw = on_hand_raw
WHERE material_id IS NOT NULL
