WITH addresses AS (
    SELECT ward, $address AS address, count(*) AS request_count,
           count(DISTINCT sr_type) AS distinct_types, count(*) - count(closed_date) AS still_open,
           max(created_date) AS last_created
    FROM $build_silver
    GROUP BY ALL
)
SELECT ward, (row_number() OVER in_order)::INT AS rank, * EXCLUDE (ward)
FROM addresses
WHERE address != '' AND request_count >= 2
WINDOW in_order AS (PARTITION BY ward ORDER BY request_count DESC, address)
QUALIFY rank <= 10
