SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(sr_number) AS distinct_ids
FROM (SELECT sr_number, count(*) AS n FROM bronze_requests GROUP BY sr_number)
