SELECT sr_type, ward, latitude, longitude, status
FROM $build_silver
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
