SELECT origin, count(*) AS requests, count(*) - count(latitude + longitude) AS without_location,
       count(*) FILTER (ward = 'Unknown') AS without_ward
FROM $build_silver
GROUP BY ALL
