WITH kept AS (
    SELECT *
    FROM archived_records
    WHERE sr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY extract_date, sr_number ORDER BY $newest_first) = 1
), cells AS (
    SELECT extract_date AS day,
           unnest(['sr_type', 'owner_department', 'status', 'origin', 'ward']) AS field,
           unnest([sr_type, owner_department, status, origin, ward]) AS value
    FROM kept
), sides AS (
    SELECT extract_date, field,
           count(*) FILTER (day = extract_date) AS here,
           count(*) FILTER (day < extract_date) AS earlier,
           sum(here) OVER batch::BIGINT AS records,
           sum(earlier) OVER batch::BIGINT AS baseline_records
    FROM (SELECT DISTINCT extract_date FROM kept)
    JOIN cells ON day BETWEEN extract_date - 28 AND extract_date
    GROUP BY extract_date, field, value
    WINDOW batch AS (PARTITION BY extract_date, field)
)
SELECT extract_date, field, records, baseline_records,
       sum(abs(here / records - earlier / nullif(baseline_records, 0))) / 2 AS drift,
       count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (here = 0) AS lost_values
FROM sides
GROUP BY ALL
