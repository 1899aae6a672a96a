WITH merged AS $bronze_after_daily_run,
newest AS (
    SELECT *
    FROM merged
    WHERE sr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
),
silver AS (SELECT * FROM (SELECT $silver_columns FROM newest) WHERE created_date IS NOT NULL),
report AS (SELECT DATE '2025-05-20' AS day),
lines AS (
    SELECT * FROM $digest_rows
    UNION ALL
    SELECT 'tables', NULL, table_name, row_count, NULL FROM $gold_inventory
    UNION ALL
    SELECT 'tables', NULL, 'bronze', count(*), NULL FROM merged
    UNION ALL
    SELECT 'tables', NULL, 'silver', count(*), NULL FROM silver
)
SELECT (SELECT day FROM report) AS report_date, section, rank, label, value,
       format('{:,}', value) AS value_text, pct_of_max
FROM lines
