-- uses: withdrawal_movements, parsed_quantities
-- quantities: opening_qty, closing_qty, withdrawn_qty, unexplained_qty
WITH readings AS (
  SELECT material_id, exported_at, arg_max(qty, update_id) AS qty
  FROM stock_updates JOIN parsed_quantities ON raw = on_hand_raw
  WHERE material_id IS NOT NULL AND qty IS NOT NULL
  GROUP BY ALL
), periods AS (
  SELECT material_id, lag(exported_at) OVER readings AS from_at, exported_at AS to_at,
         lag(qty) OVER readings AS opening_qty, qty AS closing_qty
  FROM readings
  WINDOW readings AS (PARTITION BY material_id ORDER BY exported_at)
  QUALIFY from_at IS NOT NULL
), booked AS (
  SELECT periods.*, count(movement) AS change_count, coalesce(sum(movement), 0) AS withdrawn_qty
  FROM periods LEFT JOIN withdrawal_movements AS moved
    ON moved.material_id = periods.material_id AND changed_at > from_at AND changed_at <= to_at
  GROUP BY ALL
)
SELECT *, withdrawn_qty + closing_qty - opening_qty AS unexplained_qty,
       CASE sign(unexplained_qty) WHEN -1 THEN 'loss' WHEN 1 THEN 'gain' ELSE 'balanced' END AS finding
FROM booked
