SELECT sr_number, $created_at AS created_date, $modified_at AS last_modified_date,
       $closed_at AS closed_date
FROM bronze_requests
