-- One row per log record and known column: its cell, its value if usable, and otherwise why not.
WITH known AS (
    SELECT lower(signal_name) AS name, ordinal, data_type FROM signal_specs
    UNION ALL
    SELECT 'timestamp', NULL, NULL
),
columns AS (
    SELECT file_id, header_no, names, unnest((SELECT list(known) FROM known), recursive := true)
    FROM (${log_headers})
),
places AS (
    SELECT * EXCLUDE names, len(names) AS width, len(names) + 1 - list_position(list_reverse(names), name) AS place
    FROM columns
),
cells AS (
    SELECT file_id, line_no, unnest(parts) AS cell, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(line_text, ',') AS parts FROM log_lines)
),
parsed AS (
    SELECT *, regexp_replace(cell, ${outer_blanks}, '', 'g') AS word, CASE
        WHEN data_type = 'bool' AND word IN ('true', 'false') THEN (word = 'true')::DOUBLE
        ELSE try_cast(regexp_extract(cell, ${number_prefix}, 1) AS DOUBLE)
    END AS number
    FROM (SELECT file_id, line_no FROM log_lines) JOIN places USING (file_id)
    LEFT JOIN cells USING (file_id, line_no, place)
    WHERE line_no > header_no
)
SELECT *, CASE
    WHEN coalesce(word, '') = '' OR isinf(number) THEN NULL
    WHEN number IS NULL THEN 'not_a_number'
    ELSE ${misfit}
END AS reason, if(reason IS NULL AND isfinite(number), number, NULL) AS value
FROM parsed
