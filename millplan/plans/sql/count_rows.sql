-- uses: shortage_summary
SELECT plan_rows, short_rows FROM shortage_summary
