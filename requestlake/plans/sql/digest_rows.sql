-- The digest for the relations `silver` and `report (day)`, which the including statement defines.
WITH fresh AS (SELECT * FROM silver WHERE created_date::DATE = (SELECT day FROM report)),
counts AS (
    SELECT 'top_types' AS section, sr_type AS label, count(*) AS value FROM fresh GROUP BY sr_type
    UNION ALL
    SELECT 'top_wards', 'Ward ' || ward, count(*) FROM fresh WHERE ward != 'Unknown' GROUP BY ward
)
SELECT section, (row_number() OVER in_order)::INT AS rank, label, value,
       trunc(value / max(value) OVER in_order * 100)::INT AS pct_of_max
FROM counts
WINDOW in_order AS (PARTITION BY section ORDER BY value DESC, label NULLS LAST)
QUALIFY rank <= 5
UNION ALL
SELECT 'new', NULL, 'New Requests', count(*), NULL FROM fresh
UNION ALL
SELECT 'updated', NULL, 'Updated Requests', count(*), NULL
FROM silver ANTI JOIN fresh USING (sr_number)
WHERE last_modified_date::DATE = (SELECT day FROM report)
