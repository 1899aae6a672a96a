SELECT *, floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x
FROM $build_silver
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
