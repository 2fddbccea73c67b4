WITH senders AS (SELECT seq, json_kind, item ->> '$' AS id FROM (${request_fields}) WHERE name = 'id'),
refusals AS (
    SELECT DISTINCT seq, NULL AS id, 'unreadable' AS reason FROM upsert_messages WHERE ${object_body} IS NULL
    UNION ALL
    SELECT seq, NULL, 'id_not_text' FROM senders WHERE json_kind <> 'VARCHAR'
    UNION ALL
    SELECT seq, coalesce(id, 'latest'), reason || ' in ' || name
    FROM (${request_values}) LEFT JOIN senders USING (seq)
    WHERE reason IS NOT NULL AND coalesce(json_kind, 'VARCHAR') = 'VARCHAR'
)
SELECT reason, count(*) AS messages, count(DISTINCT id) AS devices, min(seq) AS first_seq
FROM refusals
GROUP BY reason
