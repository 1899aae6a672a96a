WITH cells AS (
    SELECT field, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_requests)
    UNPIVOT INCLUDE NULLS (value FOR field IN ($fields))
)
SELECT column_name AS field, count(cells.field) AS total_rows,
       count(cells.field) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(DISTINCT value) AS distinct_values,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM (DESCRIBE bronze_requests) LEFT JOIN cells ON cells.field = column_name
GROUP BY column_name
