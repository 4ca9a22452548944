-- uses: demand_totals
-- quantities: pending_qty
SELECT order_id, material_id, description, floored_qty AS pending_qty FROM demand_totals WHERE floored_qty > 0
