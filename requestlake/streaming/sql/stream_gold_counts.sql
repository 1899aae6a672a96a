SELECT ward, status, count(*) AS request_count, count(*) - count(closed_date) AS still_open
FROM $stream_silver_upsert
GROUP BY ALL
