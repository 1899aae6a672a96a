WITH RECURSIVE requests AS (SELECT sr_number, parent_sr_number FROM $newest_bronze),
descent (sr_number, root_sr_number, depth, outcome) AS (
    SELECT sr_number, sr_number, 0, if(parent_sr_number IS NULL, 'resolved', 'dangling')
    FROM requests
    WHERE parent_sr_number IS NULL OR parent_sr_number NOT IN (SELECT sr_number FROM requests)
    UNION ALL
    SELECT child.sr_number, root_sr_number, depth + 1, outcome
    FROM descent JOIN requests AS child ON child.parent_sr_number = descent.sr_number
)
SELECT sr_number, root_sr_number, depth, coalesce(outcome, 'cycle') AS outcome
FROM requests LEFT JOIN descent USING (sr_number)
WHERE parent_sr_number IS NOT NULL
