SELECT created_date::DATE AS request_date, count(*) AS requests_created,
       count(*) - count(closed_date) AS still_open
FROM $build_silver
GROUP BY ALL
