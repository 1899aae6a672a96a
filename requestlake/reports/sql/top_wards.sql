SELECT rank, ward, ward_count FROM $daily_top_wards WHERE request_date = DATE '2025-04-30'
