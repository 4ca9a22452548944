-- uses: withdrawal_movements
-- quantities: issued_qty, returned_qty
SELECT material_id, changed_at::DATE AS work_date, count(*) AS change_count,
       sum(greatest(movement, 0)) AS issued_qty, sum(greatest(-movement, 0)) AS returned_qty
FROM withdrawal_movements
GROUP BY ALL
