-- uses: shortage_summary
SELECT material_count, order_count FROM shortage_summary
