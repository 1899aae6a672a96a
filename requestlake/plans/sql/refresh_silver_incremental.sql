WITH earlier AS $build_silver, later AS $refreshed_silver
SELECT if(sr_number IN (SELECT sr_number FROM earlier), 'update', 'insert') AS change, *
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT 'delete', * FROM earlier ANTI JOIN later USING (sr_number)
