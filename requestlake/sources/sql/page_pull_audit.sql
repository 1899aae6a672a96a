WITH answered AS (
    SELECT pull_id, count(*) AS answers, count(*) - count(elements) AS bad_answers
    FROM $judged_answers
    GROUP BY pull_id
),
paged AS (
    SELECT pull_id, count(*) AS n_pages, sum(n)::BIGINT AS n_records, bool_and(is_complete) AS whole
    FROM $counted_pages
    GROUP BY pull_id
),
different AS (
    SELECT pull_id, count(*) AS n_different
    FROM (SELECT DISTINCT pull_id, $fields FROM $paged_records)
    GROUP BY pull_id
)
SELECT pull_id, answers, bad_answers, coalesce(n_pages, 0) AS pages,
       coalesce(n_records, 0) AS records, coalesce(n_records - n_different, 0) AS repeated_records,
       coalesce(whole, false) AS is_complete
FROM answered LEFT JOIN paged USING (pull_id) LEFT JOIN different USING (pull_id)
