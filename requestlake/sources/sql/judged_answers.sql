SELECT * EXCLUDE (body), CASE WHEN http_status = 200 THEN $body_records END AS elements
FROM api_pages
