WITH records AS (
    SELECT file_id, line_no, string_split(line_text, ',') AS cells
    FROM log_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
)
SELECT file_id, line_no,
    list_transform(cells, lambda cell: try_cast(regexp_extract(cell, ${number_prefix}, 1) AS DOUBLE)) AS numbers,
    list_transform(cells, lambda cell: if(regexp_matches(cell, ${number_prefix}), NULL, cell)) AS leftovers
FROM records
