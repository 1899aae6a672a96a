WITH counts AS (
    SELECT origin, isodow(created_date)::INT AS weekday, hour(created_date)::INT AS hour_of_day,
           count(*) AS request_count
    FROM $build_silver
    GROUP BY ALL
)
SELECT * EXCLUDE (total), ((20000 * request_count + total) // (2 * total)) / 100 AS pct_of_origin
FROM (SELECT *, sum(request_count) OVER (PARTITION BY origin) AS total FROM counts)
