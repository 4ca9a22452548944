-- uses: typed_stock_updates, material_balance
-- quantities: on_hand_qty, projected_balance
WITH judged AS (
  SELECT update_id, material_id, exported_at,
         if(material_group = 'IN - FITA SLITTER', reading.on_hand_qty, 0) AS strip_qty,
         strip_qty + inbound_qty - pending_qty AS projected_balance,
         if(projected_balance >= 0, 'Ok', 'Programar') AS status,
         if(to_produce_qty > 0, 'Programar', 'Ok') AS first_status
  FROM typed_stock_updates AS reading JOIN material_balance USING (material_id)
  WHERE pending_qty > 0
)
SELECT update_id, material_id, exported_at, strip_qty AS on_hand_qty, projected_balance, status
FROM judged
QUALIFY status <> coalesce(lag(status) OVER (PARTITION BY material_id ORDER BY exported_at, update_id), first_status)
