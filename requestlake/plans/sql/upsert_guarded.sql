WITH archive AS (SELECT $fields FROM $latest_per_key WHERE sr_number IS NOT NULL)
SELECT archive.*
FROM archive LEFT JOIN bronze_requests AS held USING (sr_number)
WHERE held.last_modified_date IS NULL OR archive.last_modified_date >= held.last_modified_date
UNION ALL
SELECT held.*
FROM bronze_requests AS held LEFT JOIN archive USING (sr_number)
WHERE archive.sr_number IS NULL
   OR held.last_modified_date > archive.last_modified_date
   OR (held.last_modified_date IS NOT NULL AND archive.last_modified_date IS NULL)
