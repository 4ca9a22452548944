-- uses: reported_stock
-- quantities: on_hand_qty
WITH changes AS (
  SELECT *
  FROM (SELECT *, struct_pack(on_hand_qty, material_group, forming_die, thickness_mm) AS state FROM reported_stock)
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY material_id ORDER BY exported_at)
)
SELECT material_id, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY material_id ORDER BY exported_at) AS valid_to,
       on_hand_qty, material_group, forming_die, thickness_mm
FROM changes
