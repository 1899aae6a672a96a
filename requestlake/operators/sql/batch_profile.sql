WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY extract_date, sr_number) AS nth FROM archived_records
)
SELECT extract_date, count(*) AS total_records,
       count(*) - count(sr_number) AS null_sr_number,
       count(*) - count(created_date) AS null_created_date,
       count(*) FILTER (nth > 1 OR sr_number IS NULL) AS duplicate_count
FROM numbered
GROUP BY extract_date
