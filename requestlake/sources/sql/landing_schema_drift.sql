WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, file_path, record
    FROM (
        SELECT file_path, unnest($body_records) AS record
        FROM landing_files
        WHERE regexp_full_match(file_path, 'requests_daily_[^/]*\.json')
    )
),
known AS (
    SELECT column_name AS field, if(column_type = 'BOOLEAN', 'boolean', 'string') AS own_type
    FROM (DESCRIBE bronze_requests)
),
seen AS (
    SELECT file_path, member.key AS field,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM records, json_each(record) AS member
    QUALIFY row_number() OVER (PARTITION BY record_id, member.key ORDER BY member.id DESC) = 1
    UNION ALL
    SELECT file_path, field, 'absent'
    FROM records JOIN known ON NOT list_contains(json_keys(record), field)
)
SELECT field, json_type, count(*) AS records, count(DISTINCT file_path) AS files,
       own_type IS NOT NULL AND json_type IN ('absent', 'null', own_type) AS is_expected
FROM seen LEFT JOIN known USING (field)
GROUP BY field, json_type, own_type
