WITH served AS (
    SELECT sr_number, last_modified_date AS source_modified, struct_pack($fields) AS theirs
    FROM portal_requests
    WHERE sr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
),
held AS (
    SELECT sr_number, last_modified_date AS bronze_modified, struct_pack($fields) AS ours
    FROM $newest_bronze
)
SELECT sr_number,
       CASE WHEN ours IS NULL THEN 'missing'
            WHEN theirs IS NULL THEN 'withdrawn'
            WHEN source_modified IS NOT DISTINCT FROM bronze_modified THEN 'conflict'
            WHEN bronze_modified IS NULL OR bronze_modified < source_modified THEN 'behind'
            ELSE 'ahead' END AS difference,
       source_modified, bronze_modified
FROM served FULL JOIN held USING (sr_number)
WHERE theirs IS DISTINCT FROM ours
