-- Bronze after merging the newest row per key of `records`, which the including statement defines.
WITH batch AS (
    SELECT $fields
    FROM records
    QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY $newest_first) = 1
)
SELECT * FROM $bronze_with_batch
