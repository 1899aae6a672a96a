WITH silver AS $build_silver,
created AS (SELECT created_date::DATE AS activity_date, count(*) AS n FROM silver GROUP BY ALL),
modified AS (
    SELECT last_modified_date::DATE AS activity_date, count(*) AS n
    FROM silver
    WHERE last_modified_date::DATE != created_date::DATE
    GROUP BY ALL
)
SELECT activity_date, coalesce(created.n, 0) AS created_count,
       coalesce(modified.n, 0) AS modified_count
FROM created FULL JOIN modified USING (activity_date)
