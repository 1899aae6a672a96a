WITH live AS (SELECT count(*) AS n FROM $build_silver)
SELECT 1 AS attempt, n AS total_rows, n AS distinct_ids, true AS promoted, n AS live_rows FROM live
UNION ALL
SELECT 2, total_rows, distinct_ids, total_rows = distinct_ids,
       if(total_rows = distinct_ids, total_rows, (SELECT n FROM live))
FROM $key_uniqueness
