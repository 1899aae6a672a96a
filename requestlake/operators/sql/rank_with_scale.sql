SELECT owner_department, request_count,
       (row_number() OVER (ORDER BY request_count DESC, owner_department NULLS LAST))::INT AS rank,
       trunc(request_count / max(request_count) OVER () * 100)::INT AS pct_of_max
FROM $ordered
QUALIFY rank <= 5
