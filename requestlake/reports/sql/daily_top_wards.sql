SELECT request_date, (row_number() OVER in_order)::INT AS rank, ward, 'Ward ' || ward AS label,
       ward_count, trunc(ward_count / max(ward_count) OVER in_order * 100)::INT AS pct_of_max
FROM (
    SELECT created_date::DATE AS request_date, ward, count(*) AS ward_count
    FROM $exclude_sentinel
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY request_date ORDER BY ward_count DESC, ward)
QUALIFY rank <= 5
