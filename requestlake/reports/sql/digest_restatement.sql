SELECT modified::DATE AS report_date, count(DISTINCT sr_number) AS updated_then,
       count(*) FILTER (is_last) AS updated_now, updated_then - updated_now AS moved_on
FROM (
    SELECT *, modified = max(modified) OVER (PARTITION BY sr_number) AS is_last
    FROM $request_versions
)
WHERE ($created_at)::DATE != modified::DATE
GROUP BY modified::DATE
