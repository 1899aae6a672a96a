WITH points AS $requests_in_cells,
candidates AS (
    SELECT later.sr_number, earlier.sr_number AS earlier_sr_number, earlier.created_date,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(later.latitude - earlier.latitude) / 2) ^ 2
               + cos(radians(later.latitude)) * cos(radians(earlier.latitude))
                 * sin(radians(later.longitude - earlier.longitude) / 2) ^ 2
           ))) AS distance_m
    FROM points AS later JOIN points AS earlier USING (sr_type)
    WHERE earlier.created_date BETWEEN later.created_date - INTERVAL 72 HOURS AND later.created_date
      AND (earlier.created_date < later.created_date OR earlier.sr_number < later.sr_number)
)
SELECT sr_number, earlier_sr_number, distance_m
FROM candidates
WHERE distance_m <= 100
QUALIFY row_number() OVER (
    PARTITION BY sr_number ORDER BY created_date DESC, earlier_sr_number DESC
) = 1
