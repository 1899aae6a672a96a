WITH batch AS (
    SELECT *
    FROM $trailing_window
    QUALIFY count(*) OVER (PARTITION BY sr_number) = 1
         OR NOT coalesce(sr_number IN (SELECT sr_number FROM bronze_requests), false)
)
SELECT * FROM $bronze_with_batch
