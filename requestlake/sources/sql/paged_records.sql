SELECT pull_id, is_complete, page_offset + nth - 1 AS position, $record_fields
FROM (
    SELECT pull_id, is_complete, page_offset, unnest(elements) AS record,
           generate_subscripts(elements, 1) AS nth
    FROM $counted_pages
)
