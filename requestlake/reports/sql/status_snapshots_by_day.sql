WITH days AS (SELECT DISTINCT extract_date AS day FROM archived_records),
known AS (
    SELECT day, status, created_date
    FROM days JOIN archived_records ON extract_date <= day AND sr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, sr_number ORDER BY $newest_first) = 1
),
counts AS (
    SELECT day AS extract_date, status, count(*) AS request_count
    FROM known
    WHERE $created_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (total), ((20000 * request_count + total) // (2 * total)) / 100 AS pct_of_total
FROM (SELECT *, sum(request_count) OVER (PARTITION BY extract_date) AS total FROM counts)
