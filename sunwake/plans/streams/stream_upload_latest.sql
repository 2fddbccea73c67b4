WITH cells AS (
    SELECT *, coalesce(device_id, 'latest') AS id, epoch_us(uploaded_at) + line_no * 1000000 AS stamp_us
    FROM (${log_cells}) JOIN log_files USING (file_id)
    QUALIFY count(reason) FILTER (name <> 'timestamp') OVER (PARTITION BY file_id, line_no) = 0
),
writes AS (
    SELECT id, name, value, if(word <> '', [1, file_id, line_no], NULL) AS turn FROM cells WHERE name <> 'timestamp'
    UNION ALL
    SELECT id, unnest(['timestamp', 'updated_at']), unnest([stamp_us // 1000, stamp_us]), [1, file_id, line_no]
    FROM cells
    WHERE name = 'timestamp'
    UNION ALL
    SELECT *, [0] FROM (${stored_fields})
)
${state_after_writes}
