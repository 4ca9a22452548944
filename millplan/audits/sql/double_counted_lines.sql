-- quantities: required_qty, withdrawn_qty, excess_qty
SELECT order_id, material_id, description, item_no, required_qty, withdrawn_qty,
       count(*) AS copies, count(DISTINCT machine) AS machine_count,
       (count(*) - 1) * greatest(required_qty - withdrawn_qty, 0) AS excess_qty
FROM components
WHERE required_qty >= 1 AND order_id IS NOT NULL AND material_id IS NOT NULL AND description IS NOT NULL
GROUP BY order_id, material_id, description, item_no, required_qty, withdrawn_qty
HAVING copies > 1
