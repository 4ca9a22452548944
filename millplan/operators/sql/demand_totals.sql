-- The gross, the signed and the floored demand per order, material and description.
SELECT order_id, material_id, description,
       sum(required_qty) AS gross_qty,
       coalesce(sum(required_qty - withdrawn_qty), 0) AS signed_qty,
       coalesce(sum(required_qty - withdrawn_qty) FILTER (required_qty > withdrawn_qty), 0) AS floored_qty
FROM components
WHERE required_qty >= 1 AND order_id IS NOT NULL AND material_id IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
