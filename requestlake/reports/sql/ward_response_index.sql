WITH closed AS (
    SELECT ward, days, avg(days) OVER (PARTITION BY sr_type) AS citywide
    FROM (SELECT *, $days_to_close AS days FROM $build_silver)
    WHERE days >= 0
)
SELECT ward, count(*) AS closed_requests, avg(days) AS avg_days, avg(citywide) AS expected_days,
       avg(days) / nullif(avg(citywide), 0) AS response_index
FROM closed
GROUP BY ward
