WITH counts AS (
    SELECT field, value, count(*) AS request_count,
           regexp_replace(regexp_replace(trim(lower(value), ' '), ' +', ' ', 'g'), '^0+(\d)', '\1')
               AS plain
    FROM (SELECT sr_type, owner_department, status, origin, ward FROM $build_silver)
    UNPIVOT (value FOR field IN (sr_type, owner_department, status, origin, ward))
    GROUP BY field, value
)
SELECT field, value, request_count, first(value) OVER commonest_first AS usual_value,
       first(request_count) OVER commonest_first AS usual_count
FROM counts
WINDOW commonest_first AS (PARTITION BY field, plain ORDER BY request_count DESC, value)
QUALIFY value != usual_value
