SELECT file_id, line_no, width::INT AS header_cells, line_cells,
    any_value(cell) FILTER (name = 'timestamp') AS timestamp,
    list(cell ORDER BY ordinal) FILTER (name <> 'timestamp') AS signal_cells
FROM (${log_cells})
JOIN (SELECT file_id, line_no, len(string_split(line_text, ','))::INT AS line_cells FROM log_lines)
    USING (file_id, line_no)
GROUP BY file_id, line_no, width, line_cells
