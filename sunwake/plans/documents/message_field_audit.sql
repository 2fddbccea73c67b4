WITH fields AS (
    SELECT seq, name AS field_name,
        CASE WHEN ${is_number} THEN 'number' WHEN json_kind = 'VARCHAR' THEN 'string' ELSE lower(json_kind) END
            AS value_kind
    FROM (${request_fields})
    UNION ALL
    SELECT DISTINCT seq, '', 'unreadable' FROM upsert_messages WHERE ${object_body} IS NULL
)
SELECT field_name, value_kind,
    field_name IN ('id', 'timestamp', 'updated_at')
        OR field_name IN (SELECT lower(signal_name) FROM signal_specs) AS known,
    count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM fields
GROUP BY field_name, value_kind
