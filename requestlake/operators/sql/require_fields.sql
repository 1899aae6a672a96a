SELECT $fields FROM bronze_requests WHERE sr_number IS NOT NULL AND created_date IS NOT NULL
