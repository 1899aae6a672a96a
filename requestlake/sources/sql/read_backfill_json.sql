SELECT file_path, $fields
FROM $landed_records
WHERE regexp_full_match(file_path, 'requests_backfill_[^/]*\.json')
