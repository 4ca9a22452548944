-- uses: dated_demand
-- quantities: required_qty
SELECT (row_number() OVER (ORDER BY order_id, material_id, description))::INTEGER AS row_no, *
FROM (SELECT * FROM dated_demand ORDER BY order_id DESC, material_id DESC, description DESC LIMIT 5)
