WITH withdrawn AS (
    SELECT sr_number FROM bronze_requests WHERE sr_number IS NOT NULL
    EXCEPT
    SELECT sr_number FROM portal_requests
), earlier AS (
    WITH silver AS $build_silver
    SELECT * FROM $gold_inventory UNION ALL SELECT 'silver', count(*), count(*) FROM silver
), later AS (
    WITH silver AS (SELECT * FROM $build_silver ANTI JOIN withdrawn USING (sr_number))
    SELECT * FROM $gold_inventory UNION ALL SELECT 'silver', count(*), count(*) FROM silver
)
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       earlier.requests - later.requests AS requests_removed
FROM earlier JOIN later USING (table_name)
UNION ALL
SELECT 'bronze', count(*), count(*), 0 FROM bronze_requests
UNION ALL
SELECT 'withdrawn', 0, count(*), 0 FROM withdrawn
