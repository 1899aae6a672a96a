WITH texts AS (
    SELECT sr_number, extract_date, COLUMNS(* EXCLUDE (sr_number, extract_date, delivered))::VARCHAR
    FROM $batch_survivors
    WHERE sr_number IS NOT NULL
),
steps AS (
    SELECT field, value, lag(value) OVER in_order AS previous
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR field IN (COLUMNS(* EXCLUDE (sr_number, extract_date)))
    )
    WINDOW in_order AS (PARTITION BY sr_number, field ORDER BY extract_date)
    QUALIFY row_number() OVER in_order > 1 AND value IS DISTINCT FROM previous
)
SELECT field, count(*) FILTER (previous IS NULL) AS filled,
       count(*) FILTER (value != previous) AS changed, count(*) FILTER (value IS NULL) AS erased
FROM steps
GROUP BY field
