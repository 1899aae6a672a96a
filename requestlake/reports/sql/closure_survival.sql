WITH durations AS (
    SELECT sr_type, closed_date IS NOT NULL AS is_closed,
           (coalesce(closed_date::DATE, DATE '2025-05-01') - created_date::DATE)::INT AS days
    FROM $build_silver
),
steps AS (
    SELECT sr_type, days, (
        SELECT count(*)
        FROM durations AS other
        WHERE other.sr_type IS NOT DISTINCT FROM closings.sr_type AND other.days >= closings.days
    ) AS at_risk, closed
    FROM (
        SELECT sr_type, days, count(*) AS closed
        FROM durations
        WHERE is_closed AND days >= 0
        GROUP BY ALL
    ) AS closings
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY sr_type ORDER BY days) AS open_share
FROM steps
