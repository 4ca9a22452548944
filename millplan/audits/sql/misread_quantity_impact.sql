-- uses: meant_quantities, join_order_dates
-- quantities: pending_qty, planned_balance, corrected_balance
WITH readings AS (
  SELECT export_kind, raw, unnest([false, true]) AS corrected, unnest([read_qty, meant_qty]) AS qty FROM meant_quantities
), strips AS (
  SELECT material_id, corrected, coalesce(qty, 0) AS on_hand_qty
  FROM (SELECT *, 'stock' AS export_kind, on_hand_raw AS raw, unnest([false, true]) AS corrected FROM stock)
  LEFT JOIN readings USING (export_kind, raw, corrected)
  WHERE material_group = 'IN - FITA SLITTER'
), inbound AS (
  SELECT material_id, corrected, sum(greatest(coalesce(ordered, 0) - coalesce(delivered, 0), 0)) AS inbound_qty
  FROM (SELECT *, 'receipts' AS export_kind, unnest([false, true]) AS corrected FROM receipts)
  LEFT JOIN readings AS o(export_kind, ordered_raw, corrected, ordered) USING (export_kind, ordered_raw, corrected)
  LEFT JOIN readings AS d(export_kind, delivered_raw, corrected, delivered) USING (export_kind, delivered_raw, corrected)
  GROUP BY ALL
), plans AS (
  SELECT *, coalesce(on_hand_qty, 0) + coalesce(inbound_qty, 0) - sum(pending_qty) OVER (
           PARTITION BY material_id, corrected ORDER BY sequenced_at NULLS LAST, order_id, description, on_hand_qty
           ROWS UNBOUNDED PRECEDING) AS balance
  FROM (SELECT *, unnest([false, true]) AS corrected FROM join_order_dates)
  LEFT JOIN strips USING (material_id, corrected)
  LEFT JOIN inbound USING (material_id, corrected)
)
SELECT order_id, material_id, description, sequenced_at, pending_qty,
       min(balance) FILTER (NOT corrected) AS planned_balance,
       min(balance) FILTER (corrected) AS corrected_balance,
       if(planned_balance < 0, 'false_shortage', 'hidden_shortage') AS finding
FROM plans
GROUP BY order_id, material_id, description, sequenced_at, pending_qty
HAVING (planned_balance < 0) != (corrected_balance < 0)
