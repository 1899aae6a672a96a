SELECT *
FROM (SELECT $silver_columns FROM $latest_per_key)
WHERE sr_number IS NOT NULL AND created_date IS NOT NULL
