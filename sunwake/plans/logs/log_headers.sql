-- Each file's first line, as trimmed names in lower case.
SELECT file_id, min(line_no) AS header_no, list_transform(
    string_split(arg_min(line_text, line_no), ','),
    lambda name: lower(regexp_replace(name, ${outer_blanks}, '', 'g'))
) AS names
FROM log_lines
GROUP BY file_id
