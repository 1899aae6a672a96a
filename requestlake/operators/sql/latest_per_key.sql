SELECT $fields, count(*) OVER (PARTITION BY sr_number) AS deliveries
FROM archived_records
QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
