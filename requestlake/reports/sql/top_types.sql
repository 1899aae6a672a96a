SELECT rank, sr_type, type_count FROM $daily_top_types WHERE request_date = DATE '2025-04-30'
