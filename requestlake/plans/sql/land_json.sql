SELECT $fields FROM bronze_requests
