WITH lags AS (
    SELECT (extract_date - ($modified_at)::DATE)::INT AS lag_days, count(*) AS records
    FROM archived_records
    GROUP BY ALL
),
totals AS (
    SELECT *, (SELECT sum(records) FROM lags) AS total,
           (SELECT sum(records) FROM lags WHERE lag_days IS NOT NULL) AS known,
           (SELECT sum(records) FROM lags AS other WHERE other.lag_days <= lags.lag_days) AS so_far
    FROM lags
)
SELECT lag_days, records, ((20000 * records + total) // (2 * total)) / 100 AS pct_of_total,
       ((20000 * so_far + known) // (2 * known)) / 100 AS cumulative_pct
FROM totals
