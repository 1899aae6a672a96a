WITH newest AS (
    SELECT *
    FROM $upsert_latest
    WHERE sr_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
)
SELECT * FROM (SELECT $silver_columns FROM newest) WHERE created_date IS NOT NULL
