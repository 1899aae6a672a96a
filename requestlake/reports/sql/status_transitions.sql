SELECT status AS from_status, to_status, count(*) AS transitions,
       count(DISTINCT sr_number) AS requests,
       avg(epoch_us(valid_to) - epoch_us(valid_from)) / 3.6e9 AS avg_wait_hours
FROM (
    SELECT *, lead(status) OVER (PARTITION BY sr_number ORDER BY valid_from) AS to_status
    FROM $request_status_history
)
WHERE NOT is_current
GROUP BY status, to_status
