WITH survivors AS (
    SELECT landed_at < TIMESTAMP '2025-05-07' AS is_early, $fields
    FROM $pending_records
    QUALIFY row_number() OVER (PARTITION BY is_early, sr_number ORDER BY $newest_first) = 1
),
batch AS (SELECT $fields FROM survivors WHERE is_early),
late AS (SELECT $fields FROM survivors WHERE NOT is_early),
halfway AS $bronze_with_batch
SELECT late.* FROM late LEFT JOIN halfway USING (sr_number)
UNION ALL
SELECT * FROM halfway ANTI JOIN late USING (sr_number)
