WITH marked AS (
    SELECT *,
           status = 'Open' AND bool_or(status IN ('Completed', 'Canceled')) OVER so_far AS reopens
    FROM $request_versions
    WINDOW so_far AS (PARTITION BY sr_number ORDER BY modified)
),
each_request AS (
    SELECT last(sr_type ORDER BY modified) AS sr_type, bool_or(reopens) AS was_reopened,
           count(DISTINCT owner_department) > 1 AS was_handed_off
    FROM marked
    GROUP BY sr_number
)
SELECT sr_type, count(*) AS requests, count(*) FILTER (was_reopened) AS reopened,
       count(*) FILTER (was_handed_off) AS handed_off,
       ((20000 * reopened + requests) // (2 * requests)) / 100 AS pct_reopened,
       ((20000 * handed_off + requests) // (2 * requests)) / 100 AS pct_handed_off
FROM each_request
GROUP BY sr_type
