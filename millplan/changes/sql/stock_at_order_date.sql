-- uses: order_needs, reported_stock
-- quantities: pending_qty, on_hand_qty
SELECT need.*, exported_at, on_hand_qty, on_hand_qty >= pending_qty AS enough
FROM (SELECT * FROM order_needs WHERE sequenced_at IS NOT NULL) AS need
ASOF LEFT JOIN reported_stock AS report ON need.material_id = report.material_id AND sequenced_at >= exported_at
