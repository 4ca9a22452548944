-- uses: typed_stock_updates
SELECT * FROM typed_stock_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY material_id, exported_at)
