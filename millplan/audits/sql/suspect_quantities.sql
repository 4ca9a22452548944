-- quantities: required_qty, median_qty
SELECT machine, order_id, material_id, item_no, required_qty,
       median(required_qty::DECIMAL(20, 4)) OVER (PARTITION BY material_id) AS median_qty
FROM components
WHERE material_id IS NOT NULL AND required_qty >= 1
QUALIFY count(*) OVER (PARTITION BY material_id) >= 8 AND required_qty > 20 * median_qty
