SELECT sr_type, count(*) AS request_count FROM $build_silver GROUP BY ALL
