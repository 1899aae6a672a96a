WITH newest AS (
    SELECT *
    FROM (
        SELECT 'before' AS stage, $fields FROM bronze_requests
        UNION ALL
        SELECT 'after', $fields FROM $bronze_after_daily_run
    )
    WHERE sr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stage, sr_number ORDER BY $newest_first) = 1
),
silver AS (
    SELECT * FROM (SELECT stage, $silver_columns FROM newest) WHERE created_date IS NOT NULL
),
closings AS (
    SELECT stage, sr_type, sum($days_to_close) AS days, count(closed_date) AS n
    FROM silver
    GROUP BY ALL
),
statuses AS (
    SELECT stage, status, count(*) AS n, sum(n) OVER (PARTITION BY stage) AS total
    FROM silver
    GROUP BY stage, status
)
SELECT stage, 'requests_by_ward' AS table_name, ward AS group_value, count(*) AS requests,
       NULL::DOUBLE AS measure
FROM silver GROUP BY ALL
UNION ALL
SELECT stage, 'requests_by_type', sr_type, count(*), NULL FROM silver GROUP BY ALL
UNION ALL
SELECT stage, 'response_time_by_type', sr_type, n, ((200 * days + sign(days) * n) // (2 * n)) / 100
FROM closings WHERE n > 0
UNION ALL
SELECT stage, 'resolution_rate', status, n, ((20000 * n + total) // (2 * total)) / 100 FROM statuses
UNION ALL
SELECT stage, 'daily_volume', created_date::DATE::VARCHAR, count(*), count(*) - count(closed_date)
FROM silver GROUP BY ALL
UNION ALL
SELECT stage, 'geo_points', ward, count(*), NULL
FROM silver WHERE NOT is_missing_location GROUP BY ALL
