WITH contents AS (
    SELECT file_id, coalesce(device_id, 'latest') AS device, list(line_text ORDER BY line_no) AS content
    FROM log_lines JOIN log_files USING (file_id)
    GROUP BY ALL
)
SELECT file_id, len(content) AS line_count, min(file_id) OVER same AS first_file_id,
    count(*) OVER same AS copies, device = arg_min(device, file_id) OVER same AS same_device
FROM contents
WINDOW same AS (PARTITION BY content)
