WITH islands AS (
    SELECT sr_number, status, modified,
           row_number() OVER (PARTITION BY sr_number ORDER BY modified)
           - row_number() OVER (PARTITION BY sr_number, status ORDER BY modified) AS island
    FROM $request_versions
),
runs AS (
    SELECT sr_number, status, min(modified) AS valid_from, count(*) AS versions
    FROM islands
    GROUP BY sr_number, status, island
)
SELECT sr_number, valid_from, lead(valid_from) OVER in_order AS valid_to, status, versions,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM runs
WINDOW in_order AS (PARTITION BY sr_number ORDER BY valid_from)
