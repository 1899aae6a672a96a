WITH paused AS (
    SELECT *, created_date - INTERVAL 168 HOURS > lag(created_date) OVER in_order AS starts
    FROM (SELECT $address AS address, sr_type, created_date, duplicate FROM $build_silver)
    WHERE address != ''
    WINDOW in_order AS (PARTITION BY address, sr_type ORDER BY created_date)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER in_order AS episode
    FROM paused
    WINDOW in_order AS (PARTITION BY address, sr_type ORDER BY created_date)
)
SELECT address, sr_type, min(created_date) AS first_created, max(created_date) AS last_created,
       count(*) AS request_count, count(*) FILTER (duplicate) AS flagged_duplicates
FROM numbered
GROUP BY address, sr_type, episode
HAVING count(*) >= 2
