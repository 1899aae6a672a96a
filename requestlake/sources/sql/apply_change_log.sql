SELECT row_id, $fields
FROM (SELECT * FROM live_changes UNION ALL BY NAME SELECT *, false AS withdrawn FROM live_records)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC NULLS LAST) = 1
    AND NOT withdrawn
