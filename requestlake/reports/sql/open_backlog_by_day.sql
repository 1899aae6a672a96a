WITH silver AS $build_silver,
moves (owner_department, activity_date, opens) AS (
    SELECT owner_department, created_date::DATE, true FROM silver
    UNION ALL
    SELECT owner_department, greatest(created_date, closed_date)::DATE, false
    FROM silver
    WHERE closed_date IS NOT NULL
),
days AS (
    SELECT owner_department, activity_date, count(*) FILTER (opens) AS opened,
           count(*) FILTER (NOT opens) AS closed
    FROM moves
    GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER so_far)::BIGINT AS backlog
FROM days
WINDOW so_far AS (PARTITION BY owner_department ORDER BY activity_date)
