SELECT DISTINCT $fields FROM archived_records
