-- One row per readable catalog copy and distinct name, with the items of its last entry that are of the right kind.
WITH entries AS (
    SELECT copy_id, key AS signal_name, min(member.id) AS place, last(member.value ORDER BY member.id) AS entry
    FROM format_copies, json_each(${object_body}) AS member
    GROUP BY ALL
),
items AS (
    SELECT *, if(json_type(entry) = 'ARRAY', json_extract(entry, '$[*]'), []) AS items FROM entries
),
kinds AS (
    SELECT *,
        list_transform(items, lambda item: if(json_type(item) = 'VARCHAR', item ->> '$', NULL)) AS texts,
        list_transform(items, lambda item: if(${is_number}, try_cast(item ->> '$' AS DOUBLE), NULL)) AS numbers
    FROM items
)
SELECT copy_id, signal_name, (row_number() OVER (PARTITION BY copy_id ORDER BY place) - 1)::INT AS ordinal,
    len(items) = 6 AS has_six, numbers[1] AS num_bytes, texts[2] AS data_type, texts[3] AS unit,
    numbers[4] AS nominal_min, numbers[5] AS nominal_max, texts[6] AS group_label
FROM kinds
