-- Each request that can be applied, once, with its device.
WITH senders AS (FROM (${request_fields}) WHERE name = 'id'),
refused AS (
    SELECT seq FROM (${request_values}) WHERE reason IS NOT NULL
    UNION
    SELECT seq FROM senders WHERE json_kind <> 'VARCHAR'
)
SELECT DISTINCT seq, received_at, coalesce(item ->> '$', 'latest') AS id
FROM upsert_messages ANTI JOIN refused USING (seq) LEFT JOIN senders USING (seq)
WHERE ${object_body} IS NOT NULL
