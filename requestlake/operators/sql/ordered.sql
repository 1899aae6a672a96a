SELECT owner_department, count(*) AS request_count,
       row_number() OVER (ORDER BY count(*) DESC, owner_department NULLS LAST)::INT AS position
FROM $build_silver
GROUP BY owner_department
ORDER BY position
