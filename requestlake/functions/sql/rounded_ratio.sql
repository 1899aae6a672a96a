SELECT sr_type,
       ((20000 * count(*) FILTER (duplicate) + count(*)) // (2 * count(*))) / 100 AS pct_duplicate
FROM $build_silver
GROUP BY sr_type
