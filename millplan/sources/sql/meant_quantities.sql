-- Every quantity text of the stock and of the receipts, with its value once that export has voted on its marks.
-- uses: parsed_quantities
WITH cells AS (
  SELECT 'stock' AS export_kind, on_hand_raw AS raw FROM stock
  UNION ALL SELECT 'receipts', unnest([ordered_raw, delivered_raw]) FROM receipts
), texts AS (
  SELECT *, trim(raw, ' ') AS text,
         CASE WHEN text LIKE '(%)' THEN text[2:-2] WHEN text LIKE '%-' THEN text[:-2]
              WHEN text[1] IN ('+', '-') THEN text[2:] ELSE text END AS body,
         regexp_full_match(body, '(\d+|[1-9]\d{0,2}((,\d{3})+|([ ''\x{A0}\x{202F}]\d{3})+))(\.\d+)?') AS by_point,
         regexp_full_match(body, '(\d+|[1-9]\d{0,2}((\.\d{3})+|([ ''\x{A0}\x{202F}]\d{3})+))(,\d+)?') AS by_comma
  FROM cells
), votes AS (
  SELECT export_kind,
         count(*) FILTER (body LIKE '%.%' AND by_point AND NOT by_comma) AS decimal_points,
         count(*) FILTER (body LIKE '%.%' AND by_comma AND NOT by_point) AS thousands_points,
         count(*) FILTER (body LIKE '%,%' AND by_comma AND NOT by_point) AS decimal_commas,
         count(*) FILTER (body LIKE '%,%' AND by_point AND NOT by_comma) AS thousands_commas
  FROM texts
  GROUP BY ALL
), marked AS (
  SELECT DISTINCT export_kind, raw, body, if(regexp_matches(text, '[-(]'), -1, 1) AS sign,
         CASE WHEN by_point != by_comma THEN if(by_point, '.', ',')
              WHEN NOT by_point THEN NULL
              WHEN body NOT LIKE '%,%' THEN if(thousands_points > decimal_points, ',', '.')
              WHEN decimal_commas != thousands_commas THEN if(decimal_commas > thousands_commas, ',', '.')
         END AS decimal_mark
  FROM texts JOIN votes USING (export_kind)
)
SELECT export_kind, raw, qty AS read_qty,
       if(decimal_mark IS NULL, qty, sign * TRY_CAST(
         replace(regexp_replace(body, '[^0-9' || decimal_mark || ']', '', 'g'), ',', '.') AS DECIMAL(18, 3)
       )) AS meant_qty
FROM marked LEFT JOIN parsed_quantities USING (raw)
