SELECT $fields
FROM portal_requests
QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
