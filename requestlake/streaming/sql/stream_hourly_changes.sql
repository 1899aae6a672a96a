SELECT date_trunc('hour', $modified_at) AS hour_start, owner_department, count(*) AS changes,
       count($closed_at) AS closed_changes
FROM archived_records
GROUP BY ALL
