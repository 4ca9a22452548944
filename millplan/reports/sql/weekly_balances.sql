-- uses: order_needs, subtract_quantities, material_balance
WITH movements AS (
  SELECT material_id, coalesce(sequenced_at, DATE '2025-06-30') AS moment, pending_qty AS taken, 0 AS added
  FROM order_needs
  UNION ALL
  SELECT material_id, coalesce(due_at, DATE '2025-01-06'), 0, open_qty FROM subtract_quantities
  UNION ALL
  SELECT material_id, unnest(generate_series(DATE '2025-01-06', DATE '2025-06-30', INTERVAL 7 DAY)), 0, 0
  FROM material_balance
), weeks AS (
  SELECT material_id,
         least(greatest(date_trunc('week', moment)::DATE, DATE '2025-01-06'), DATE '2025-06-30') AS week_start,
         sum(taken) AS demand_qty, sum(added) AS supply_qty
  FROM movements
  GROUP BY ALL
)
SELECT weeks.*,
       on_hand_qty + sum(supply_qty - demand_qty) OVER (PARTITION BY material_id ORDER BY week_start) AS closing_balance
FROM weeks JOIN material_balance USING (material_id)
