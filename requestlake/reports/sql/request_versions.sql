SELECT *
FROM (SELECT *, $modified_at AS modified FROM archived_records)
WHERE sr_number IS NOT NULL AND modified IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sr_number, modified
    ORDER BY sr_type DESC NULLS LAST, sr_short_code DESC NULLS LAST,
             owner_department DESC NULLS LAST, status DESC NULLS LAST, origin DESC NULLS LAST,
             created_date DESC NULLS LAST, $newest_first
) = 1
