SELECT * FROM $build_silver WHERE created_date::DATE = DATE '2025-04-30'
