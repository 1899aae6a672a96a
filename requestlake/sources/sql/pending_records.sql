SELECT * FROM $landed_records WHERE regexp_full_match(file_path, 'requests_daily_[^/]*\.json')
