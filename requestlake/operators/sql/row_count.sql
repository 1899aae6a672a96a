SELECT count(*) AS row_count FROM bronze_requests
