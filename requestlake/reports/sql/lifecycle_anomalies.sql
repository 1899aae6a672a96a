SELECT sr_number, anomaly, status, created_date, last_modified_date, closed_date
FROM (
    SELECT *, closed_date < created_date AS closed_before_created,
           last_modified_date < created_date AS modified_before_created,
           status IN ('Completed', 'Canceled') AND closed_date IS NULL AS finished_without_close,
           status = 'Open' AND closed_date IS NOT NULL AS open_with_close
    FROM $build_silver
)
UNPIVOT (applies FOR anomaly IN (
    closed_before_created, modified_before_created, finished_without_close, open_with_close
))
WHERE applies
