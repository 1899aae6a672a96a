SELECT request_date, (row_number() OVER in_order)::INT AS rank, sr_type, type_count,
       trunc(type_count / max(type_count) OVER in_order * 100)::INT AS pct_of_max
FROM (
    SELECT created_date::DATE AS request_date, sr_type, count(*) AS type_count
    FROM $build_silver
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY request_date ORDER BY type_count DESC, sr_type NULLS LAST)
QUALIFY rank <= 5
