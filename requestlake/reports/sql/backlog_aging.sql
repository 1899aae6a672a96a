WITH bands AS (
    SELECT owner_department,
           CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
                ELSE '0-7' END AS age_band,
           count(*) AS open_requests,
           first(sr_number ORDER BY created_date, sr_number) AS oldest_sr_number
    FROM (SELECT *, DATE '2025-05-01' - created_date::DATE AS age FROM $build_silver)
    WHERE closed_date IS NULL
    GROUP BY ALL
)
SELECT owner_department, age_band, open_requests,
       ((20000 * open_requests + total) // (2 * total)) / 100 AS pct_of_department, oldest_sr_number
FROM (SELECT *, sum(open_requests) OVER (PARTITION BY owner_department) AS total FROM bands)
