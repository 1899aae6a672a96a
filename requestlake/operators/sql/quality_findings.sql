WITH profile AS $batch_profile,
findings (extract_date, finding, records, wording) AS (
    SELECT extract_date, 'null_sr_number', null_sr_number, 'records have a null sr_number'
    FROM profile
    UNION ALL
    SELECT extract_date, 'null_created_date', null_created_date, 'records have a null created_date'
    FROM profile
    UNION ALL
    SELECT extract_date, 'duplicate_count', duplicate_count,
           'duplicate sr_number(s) found in source file'
    FROM profile
)
SELECT extract_date, finding, records, records || ' ' || wording AS message
FROM findings
WHERE records > 0
