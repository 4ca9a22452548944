SELECT DISTINCT plant_id, run_at, strftime(run_at, '%Y%m%d_%H%M%S') AS run_id FROM export_files
