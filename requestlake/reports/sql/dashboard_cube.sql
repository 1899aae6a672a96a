SELECT * EXCLUDE (days, n),
       ((200 * days + sign(days) * n) // nullif(2 * n, 0)) / 100 AS avg_days_to_close
FROM (
    SELECT grouping(ward) = 0 AS by_ward, grouping(sr_type) = 0 AS by_type,
           grouping(status) = 0 AS by_status, ward, sr_type, status, count(*) AS request_count,
           count(*) - count(closed_date) AS still_open, sum($days_to_close) AS days,
           count(closed_date) AS n
    FROM $build_silver
    GROUP BY CUBE (ward, sr_type, status)
)
WHERE request_count > 0
