SELECT DISTINCT receipts.material_id AS product_id, components.material_id AS input_id
FROM receipts JOIN components USING (order_id)
WHERE required_qty >= 1 AND receipts.material_id <> components.material_id
