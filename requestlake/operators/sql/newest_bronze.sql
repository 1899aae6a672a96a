SELECT $fields
FROM bronze_requests
WHERE sr_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
