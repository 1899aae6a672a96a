WITH calendar AS (
    SELECT unnest(range(min(extract_date), max(extract_date) + 1, INTERVAL 1 DAY))::DATE AS day
    FROM archived_records
)
SELECT day AS extract_date, count(archived_records.extract_date) AS total_records,
       total_records > 0 AS passed,
       (SELECT max(extract_date) FROM archived_records WHERE extract_date < day) AS last_good_date
FROM calendar LEFT JOIN archived_records ON archived_records.extract_date = day
GROUP BY day
