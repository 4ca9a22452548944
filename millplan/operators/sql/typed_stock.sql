-- uses: parsed_quantities
SELECT material_id, on_hand_raw, material_group, forming_die,
       if(isnan(thickness_mm), NULL, thickness_mm) AS thickness_mm, qty AS on_hand_qty
FROM stock LEFT JOIN parsed_quantities ON raw = on_hand_raw
