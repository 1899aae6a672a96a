SELECT sr_number, field, raw_value
FROM (
    SELECT sr_number,
           if($created_at IS NULL, created_date, NULL) AS created_date,
           if($modified_at IS NULL, last_modified_date, NULL) AS last_modified_date,
           if($closed_at IS NULL, closed_date, NULL) AS closed_date,
           if($lat IS NULL, latitude, NULL) AS latitude,
           if($lon IS NULL, longitude, NULL) AS longitude
    FROM $newest_bronze AS newest
    WHERE newest.created_date IS NOT NULL
)
UNPIVOT (
    raw_value FOR field IN (created_date, last_modified_date, closed_date, latitude, longitude)
)
