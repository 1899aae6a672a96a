SELECT $fields, extract_date
FROM $batch_survivors
QUALIFY sr_number IS NULL OR extract_date = max(extract_date) OVER (PARTITION BY sr_number)
