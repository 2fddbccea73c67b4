SELECT * FROM telemetry_history
UNION ALL
SELECT (${last_history_id}) + row_number() OVER (ORDER BY file_id, line_no),
    coalesce(device_id, 'latest'), timestamp, uploaded_at, ${history_signals}
FROM (${history_log_records}) JOIN log_files USING (file_id)
WHERE good
