WITH records AS (SELECT $fields FROM $pending_records UNION ALL SELECT * FROM $changed_on)
SELECT * FROM $bronze_with_newest
