SELECT $silver_columns FROM bronze_requests
