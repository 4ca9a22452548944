SELECT material_id, if(lot_size > 0, lot_size, NULL) AS lot_size,
       if(lead_days BETWEEN 0 AND 998, lead_days, NULL) AS lead_days
FROM material_master
