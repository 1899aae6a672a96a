WITH records AS $pending_records
SELECT * FROM $bronze_with_newest
