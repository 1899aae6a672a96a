WITH pages AS (
    SELECT *, len(elements) AS n, len(elements) < page_limit AS is_short
    FROM $judged_answers
    WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY response_id DESC) = 1
),
counted AS (
    SELECT *
    FROM pages
    QUALIFY page_offset <= coalesce(
        min(page_offset) FILTER (is_short) OVER (PARTITION BY pull_id), page_offset
    )
),
fitted AS (
    SELECT *, page_offset = sum(n) OVER (PARTITION BY pull_id ORDER BY page_offset) - n AS fits
    FROM counted
)
SELECT *, bool_and(fits) OVER pull AND bool_or(is_short) OVER pull AS is_complete
FROM fitted
WINDOW pull AS (PARTITION BY pull_id)
