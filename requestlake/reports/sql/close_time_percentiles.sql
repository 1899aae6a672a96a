SELECT sr_type, n AS closed_requests, days[(50 * n + 99) // 100] AS p50_days,
       days[(90 * n + 99) // 100] AS p90_days, days[(99 * n + 99) // 100] AS p99_days,
       days[n] AS max_days
FROM (
    SELECT sr_type, count(*) AS n, list_sort(list($days_to_close::INT)) AS days
    FROM $build_silver
    WHERE closed_date IS NOT NULL
    GROUP BY sr_type
)
