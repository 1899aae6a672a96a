SELECT sr_number, requests.sr_type, owner_department,
       date_diff('day', created_date::DATE, DATE '2025-05-01')::INT AS days_open, p90_days
FROM $build_silver AS requests
JOIN $close_time_percentiles AS usual ON requests.sr_type IS NOT DISTINCT FROM usual.sr_type
WHERE closed_date IS NULL AND days_open > p90_days
