WITH records AS $missed_changes
SELECT * FROM $bronze_with_newest
