SELECT file_id, line_no, name AS column_name, coalesce(reason, 'no_timestamp') AS reason, word AS cell_text
FROM (${log_cells})
WHERE reason IS NOT NULL OR (name = 'timestamp' AND value IS NULL)
