-- The change for each good log record, without its two wall-clock times.
WITH senders AS (
    SELECT file_id, line_no,
        string_split(line_text, ',')[len(names) + 1 - list_position(list_reverse(names), 'id')] AS id_cell,
        coalesce(nullif(regexp_replace(id_cell, ${outer_blanks}, '', 'g'), ''), device_id, 'latest') AS id
    FROM log_lines JOIN (${log_headers}) USING (file_id) JOIN log_files USING (file_id)
),
writes AS (
    SELECT id, name, if(name = 'timestamp', NULL, value) AS value, [file_id, line_no] AS turn
    FROM (${log_cells}) JOIN senders USING (file_id, line_no)
    WHERE word <> '' OR name = 'timestamp'
    QUALIFY count(reason) FILTER (name <> 'timestamp') OVER (PARTITION BY file_id, line_no) = 0
)
SELECT turn[1] AS file_id, turn[2] AS line_no, * EXCLUDE (turn, timestamp, updated_at)
FROM (${state_after_each_write})
