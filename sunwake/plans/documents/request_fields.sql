-- One row per distinct readable request and name in lower case, with the last value given for it.
SELECT seq, lower(key) AS name, member.value AS item, member.type AS json_kind
FROM (SELECT DISTINCT seq, body FROM upsert_messages), json_each(${object_body}) AS member
QUALIFY row_number() OVER (PARTITION BY seq, lower(key) ORDER BY member.id DESC) = 1
