-- uses: upsert_stock as stock, merge_component_changes as components, material_balance
-- quantities: pending_qty, on_hand_qty, inbound_qty, opening_balance, to_produce_qty, surplus_qty
SELECT * FROM material_balance
