-- uses: coerce_receipts
-- quantities: ordered_qty, delivered_qty, open_qty, difference_qty
SELECT *, greatest(coalesce(ordered_qty, 0)::DECIMAL(38, 3) - coalesce(delivered_qty, 0), 0) AS open_qty,
       ordered_qty::DECIMAL(38, 3) - delivered_qty AS difference_qty
FROM coerce_receipts
