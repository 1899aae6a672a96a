WITH compared AS (
    SELECT *, lag(record) OVER (PARTITION BY sr_number ORDER BY extract_date) AS previous
    FROM (SELECT *, struct_pack($fields) AS record FROM $batch_survivors)
),
judged AS (
    SELECT extract_date, delivered,
           CASE WHEN sr_number IS NULL OR previous IS NULL THEN 'inserted'
                WHEN record IS NOT DISTINCT FROM previous THEN 'unchanged'
                WHEN previous.last_modified_date IS NULL THEN 'updated'
                WHEN last_modified_date >= previous.last_modified_date THEN 'updated'
                ELSE 'regressed' END AS outcome
    FROM compared
)
SELECT extract_date, sum(delivered)::BIGINT AS total_records, total_records - count(*) AS discarded,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'regressed') AS regressed
FROM judged
GROUP BY extract_date
