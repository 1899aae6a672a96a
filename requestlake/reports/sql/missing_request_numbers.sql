WITH keys AS (
    SELECT sr_number, regexp_replace(number, '\d+(\D*)$$', '#\1') AS series,
           try_cast(regexp_extract(number, '(\d+)\D*$$', 1) AS BIGINT) AS serial
    FROM (SELECT DISTINCT sr_number, trim(upper(sr_number), ' ') AS number FROM bronze_requests)
    WHERE sr_number IS NOT NULL
), steps AS (
    SELECT series, serial, lead(serial) OVER (PARTITION BY series ORDER BY serial) AS next
    FROM keys
    WHERE serial IS NOT NULL
)
SELECT series, serial + 1 AS first_missing, next - 1 AS last_missing, next - serial - 1 AS missing,
       NULL AS unnumbered
FROM steps
WHERE next - serial > 1
UNION ALL
SELECT NULL, NULL, NULL, NULL, sr_number FROM keys WHERE serial IS NULL
