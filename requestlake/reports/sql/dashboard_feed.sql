WITH measured (report, label, measure) AS (
    SELECT 'requests_by_ward', ward, request_count::DOUBLE FROM $requests_by_ward
    UNION ALL
    SELECT 'requests_by_type', sr_type, request_count FROM $requests_by_type
    UNION ALL
    SELECT 'resolution_rate', status, request_count FROM $resolution_rate
    UNION ALL
    SELECT 'response_time_by_type', sr_type, avg_days_to_close FROM $response_time_by_type
)
SELECT report, (row_number() OVER in_order)::INT AS position, label, measure
FROM measured
WINDOW in_order AS (PARTITION BY report ORDER BY measure DESC, label NULLS LAST)
UNION ALL
SELECT 'daily_volume', (row_number() OVER (ORDER BY request_date))::INT, request_date::VARCHAR,
       requests_created
FROM $daily_volume
