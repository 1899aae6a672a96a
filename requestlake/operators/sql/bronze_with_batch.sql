-- Bronze after merging the relation `batch`, which the including statement defines.
SELECT batch.* FROM batch LEFT JOIN bronze_requests USING (sr_number)
UNION ALL
SELECT $fields FROM bronze_requests ANTI JOIN batch USING (sr_number)
