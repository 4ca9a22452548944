-- Every quantity text of the exports that is a number, with its value.
WITH texts AS (
  SELECT on_hand_raw AS raw FROM stock
  UNION SELECT ordered_raw FROM receipts
  UNION SELECT delivered_raw FROM receipts
  UNION SELECT on_hand_raw FROM stock_updates
)
SELECT raw, TRY_CAST(trim(raw, ' ') AS DECIMAL(18, 3)) AS qty
FROM texts
WHERE regexp_full_match(raw, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
