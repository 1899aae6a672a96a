WITH records AS (SELECT * FROM portal_requests WHERE sr_number IS NOT NULL)
SELECT * FROM $bronze_with_newest
