SELECT file_path, landed_at, $record_fields
FROM (SELECT file_path, landed_at, unnest($body_records) AS record FROM landing_files)
