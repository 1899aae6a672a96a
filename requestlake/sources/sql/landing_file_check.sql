WITH judged AS (
    SELECT file_path, body, n,
           CASE WHEN starts_with(file_path, 'processed/') THEN 'archived'
                WHEN regexp_full_match(file_path, 'requests_backfill_[^/]*\.json') THEN 'backfill'
                WHEN NOT regexp_full_match(file_path, 'requests_daily_[^/]*\.json') THEN 'stray'
                WHEN n IS NULL THEN 'broken'
                WHEN n = 0 THEN 'empty'
                ELSE 'ready' END AS verdict
    FROM (SELECT *, len($body_records) AS n FROM landing_files)
)
SELECT file_path, verdict, CASE WHEN verdict IN ('ready', 'empty') THEN n END AS records,
       strlen(body) AS body_bytes,
       CASE WHEN verdict = 'ready'
            THEN nullif(min(file_path) OVER (PARTITION BY verdict, body), file_path) END AS copy_of
FROM judged
