WITH records AS (
    SELECT $record_fields,
           record ->> '$$.location.latitude' AS location_latitude,
           record ->> '$$.location.longitude' AS location_longitude,
           CASE WHEN json_type(record, '$$.tags') = 'ARRAY' THEN record ->> '$$.tags[*]' END AS tags
    FROM (
        SELECT unnest($body_records) AS record
        FROM landing_files
        WHERE regexp_full_match(file_path, 'requests_daily_[^/]*\.json')
    )
), batch AS (
    SELECT *
    FROM records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sr_number
        ORDER BY $newest_first, location_latitude DESC NULLS LAST,
                 location_longitude DESC NULLS LAST,
                 list_transform(tags, lambda tag: coalesce('1' || tag, '0')) DESC NULLS LAST
    )
)
SELECT batch.* FROM batch LEFT JOIN bronze_requests USING (sr_number)
UNION ALL BY NAME
SELECT $fields FROM bronze_requests ANTI JOIN batch USING (sr_number)
