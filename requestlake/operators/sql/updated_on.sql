SELECT *
FROM $build_silver
WHERE last_modified_date::DATE = DATE '2025-04-30' AND created_date::DATE != DATE '2025-04-30'
