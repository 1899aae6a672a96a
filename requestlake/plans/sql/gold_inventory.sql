-- The sizes of the gold tables for the relation `silver`, which the including statement defines.
SELECT 'requests_by_ward' AS table_name, count(DISTINCT ward) AS row_count, count(*) AS requests
FROM silver
UNION ALL
SELECT 'requests_by_type', count(DISTINCT [sr_type]), count(*) FROM silver
UNION ALL
SELECT 'resolution_rate', count(DISTINCT [status]), count(*) FROM silver
UNION ALL
SELECT 'daily_volume', count(DISTINCT created_date::DATE), count(*) FROM silver
UNION ALL
SELECT 'response_time_by_type', count(DISTINCT [sr_type]), count(*)
FROM silver
WHERE closed_date IS NOT NULL
UNION ALL
SELECT 'geo_points', count(*), count(*) FROM silver WHERE NOT is_missing_location
