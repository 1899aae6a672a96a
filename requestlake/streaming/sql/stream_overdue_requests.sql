SELECT sr_number, sr_type, owner_department, created_date,
       ((SELECT max(extract_date) FROM archived_records) - created_date::DATE)::INT AS days_open
FROM $stream_silver_upsert
WHERE closed_date IS NULL AND days_open > 30
