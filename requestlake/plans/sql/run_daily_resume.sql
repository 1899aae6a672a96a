WITH run AS $run_daily,
steps (step, output_rows, first_outcome, second_outcome) AS (
    SELECT 'extract', count(*), 'done', 'kept' FROM $changed_on
    UNION ALL
    SELECT label, value, 'done', 'kept'
    FROM run
    WHERE section = 'tables' AND label IN ('bronze', 'silver')
    UNION ALL
    SELECT 'gold', sum(value)::BIGINT, 'failed', 'done'
    FROM run
    WHERE section = 'tables' AND label NOT IN ('bronze', 'silver')
    UNION ALL
    SELECT 'digest', count(*), 'not_run', 'done' FROM run WHERE section != 'tables'
)
SELECT 1 AS attempt, step, first_outcome AS outcome,
       if(first_outcome = 'done', output_rows, NULL) AS output_rows
FROM steps
UNION ALL
SELECT 2, step, second_outcome, output_rows FROM steps
