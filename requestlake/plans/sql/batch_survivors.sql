SELECT $fields, extract_date, count(*) OVER (PARTITION BY extract_date, sr_number) AS delivered
FROM archived_records
QUALIFY row_number() OVER (PARTITION BY extract_date, sr_number ORDER BY $newest_first) = 1
