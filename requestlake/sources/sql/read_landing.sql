SELECT file_path,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
            THEN try_cast(day AS DATE) END AS extract_date,
       $fields
FROM (SELECT *, substr(file_path, 16, 10) AS day FROM $pending_records)
