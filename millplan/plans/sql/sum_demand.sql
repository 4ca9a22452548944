-- uses: demand_totals
-- quantities: required_qty
SELECT order_id, material_id, description, gross_qty AS required_qty FROM demand_totals
