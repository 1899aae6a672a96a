WITH statuses AS (SELECT status, count(*) AS n FROM $build_silver GROUP BY ALL)
SELECT status, n AS request_count, ((20000 * n + total) // (2 * total)) / 100 AS pct_of_total
FROM (SELECT *, sum(n) OVER () AS total FROM statuses)
