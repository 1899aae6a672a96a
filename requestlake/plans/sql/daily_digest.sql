WITH silver AS $build_silver, report AS (SELECT DATE '2025-04-30' AS day)
SELECT (SELECT day FROM report) AS report_date, section, rank, label, value,
       format('{:,}', value) AS value_text, pct_of_max
FROM $digest_rows
