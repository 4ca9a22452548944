-- uses: parsed_quantities
WITH cells AS (
  SELECT 'on_hand_raw' AS source_column, material_id, on_hand_raw AS raw FROM stock
  UNION ALL SELECT 'ordered_raw', material_id, ordered_raw FROM receipts
  UNION ALL SELECT 'delivered_raw', material_id, delivered_raw FROM receipts
)
SELECT source_column,
       CASE WHEN raw IS NULL THEN 'missing'
            WHEN qty IS NOT NULL THEN 'valid'
            WHEN regexp_full_match(raw, ' *') THEN 'blank'
            WHEN raw LIKE '%,%' THEN 'comma'
            WHEN regexp_matches(raw, '[0-9]- *$') THEN 'trailing_minus'
            ELSE 'other' END AS text_form,
       count(*) AS row_count, count(DISTINCT material_id) AS material_count, min(raw) AS example_raw
FROM cells LEFT JOIN parsed_quantities USING (raw)
GROUP BY ALL
