WITH requests AS (
    SELECT false AS is_after, * FROM $build_silver
    UNION ALL
    SELECT true, * FROM $refreshed_silver
),
grouped (is_after, table_name, group_value) AS (
    SELECT is_after, 'requests_by_ward', ward FROM requests
    UNION ALL
    SELECT is_after, 'requests_by_type', sr_type FROM requests
    UNION ALL
    SELECT is_after, 'resolution_rate', status FROM requests
    UNION ALL
    SELECT is_after, 'daily_volume', created_date::DATE::VARCHAR FROM requests
    UNION ALL
    SELECT is_after, 'response_time_by_type', sr_type FROM requests WHERE closed_date IS NOT NULL
)
SELECT table_name, group_value, count(*) FILTER (NOT is_after) AS requests_before,
       count(*) FILTER (is_after) AS requests_after
FROM grouped
GROUP BY table_name, group_value
