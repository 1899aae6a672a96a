WITH sent AS (
    SELECT extract_date, sr_number, max(last_modified_date) AS version
    FROM archived_records
    GROUP BY ALL
),
held AS (SELECT sr_number, max(last_modified_date) AS version FROM bronze_requests GROUP BY ALL)
SELECT extract_date, count(sent.sr_number) AS batch_keys,
       count(sent.sr_number) FILTER (held.sr_number IS NULL) AS missing_keys,
       count(held.sr_number) FILTER (
           held.version < sent.version OR (held.version IS NULL AND sent.version IS NOT NULL)
       ) AS behind_keys,
       ((20000 * (missing_keys + behind_keys) + batch_keys) // nullif(2 * batch_keys, 0)) / 100
           AS pct_unmerged
FROM sent LEFT JOIN held ON held.sr_number = sent.sr_number
GROUP BY extract_date
