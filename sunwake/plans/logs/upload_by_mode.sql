WITH verdicts AS (
    SELECT 'history' AS target, file_id, good FROM (${history_log_records})
    UNION ALL
    SELECT 'latest', file_id, count(reason) = 0
    FROM (${log_cells})
    WHERE name <> 'timestamp'
    GROUP BY file_id, line_no
),
files AS (
    SELECT file_id, if(upload_mode = 'batch', 'history', 'latest') AS target,
        if(file_id IN (SELECT file_id FROM log_lines), 'done', 'missing') AS status
    FROM log_files
)
SELECT file_id, target, status,
    count(good) AS total, count(*) FILTER (good) AS loaded, count(*) FILTER (NOT good) AS failed
FROM files LEFT JOIN verdicts USING (file_id, target)
GROUP BY ALL
