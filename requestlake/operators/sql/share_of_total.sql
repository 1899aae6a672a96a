SELECT owner_department, request_count,
       ((20000 * request_count + total) // (2 * total)) / 100 AS pct_of_total
FROM (SELECT *, sum(request_count) OVER () AS total FROM $ordered)
