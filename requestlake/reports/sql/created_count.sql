SELECT count(*) AS created_count FROM $created_on
