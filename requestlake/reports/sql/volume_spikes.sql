WITH counts AS (
    SELECT sr_type, created_date::DATE AS request_date, count(*) AS request_count
    FROM $build_silver
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.request_count), 0)::BIGINT
        FROM counts AS earlier
        WHERE earlier.sr_type IS NOT DISTINCT FROM counts.sr_type
          AND counts.request_date - earlier.request_date BETWEEN 1 AND 28
    ) AS prior_count
    FROM counts
)
SELECT *, 28 * request_count / nullif(prior_count, 0) AS times_usual
FROM compared
WHERE request_count >= 3 AND 28 * request_count >= 3 * prior_count
