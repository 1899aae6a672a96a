SELECT $fields,
       CASE WHEN sr_number IS NULL THEN 'null_key'
            WHEN row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) > 1
                THEN 'superseded'
            WHEN created_date IS NULL THEN 'null_created_date'
            WHEN $created_at IS NULL THEN 'unreadable_created_date' END AS reason
FROM bronze_requests
QUALIFY reason IS NOT NULL
