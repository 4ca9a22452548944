-- uses: union_sources as components, listed_schedules as schedules, write_snapshot
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, cumulative_demand, projected_balance
WITH present AS (
  SELECT 'components' AS export_kind, machine FROM components
  UNION SELECT 'schedules', machine FROM schedules
  UNION SELECT 'stock', NULL FROM stock
  UNION SELECT 'receipts', NULL FROM receipts
)
SELECT * FROM write_snapshot WHERE NOT EXISTS (SELECT export_kind, machine FROM export_manifest EXCEPT FROM present)
