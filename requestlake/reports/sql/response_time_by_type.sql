SELECT sr_type, ((200 * days + sign(days) * n) // (2 * n)) / 100 AS avg_days_to_close,
       n AS total_requests
FROM (
    SELECT sr_type, sum($days_to_close) AS days, count(closed_date) AS n
    FROM $build_silver
    GROUP BY ALL
)
WHERE n > 0
