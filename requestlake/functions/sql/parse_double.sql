SELECT sr_number, $lat AS latitude, $lon AS longitude FROM bronze_requests
