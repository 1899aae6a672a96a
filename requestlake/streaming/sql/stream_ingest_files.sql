SELECT file_path, $fields FROM $pending_records
