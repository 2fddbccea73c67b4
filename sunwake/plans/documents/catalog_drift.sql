WITH expected AS (
    SELECT copy_id, unnest((SELECT list(signal_specs) FROM signal_specs), recursive := true)
    FROM format_copies
    WHERE ${object_body} IS NOT NULL
),
differences AS (
    SELECT copy_id, signal_name, unnest(CASE
        WHEN c.ordinal IS NULL THEN ['missing']
        WHEN e.ordinal IS NULL THEN ['extra']
        WHEN NOT has_six THEN ['malformed']
        ELSE [
            if(c.num_bytes = e.num_bytes, NULL, 'num_bytes'),
            if(c.data_type = e.data_type, NULL, 'data_type'),
            if(c.unit = e.unit, NULL, 'unit'),
            if(c.nominal_min = e.nominal_min, NULL, 'nominal_min'),
            if(c.nominal_max = e.nominal_max, NULL, 'nominal_max'),
            if(c.group_label = e.group_label, NULL, 'group_label')
        ]
    END) AS difference
    FROM (${catalog_items}) c FULL JOIN expected e USING (copy_id, signal_name)
    UNION ALL
    SELECT copy_id, '', 'unreadable' FROM format_copies WHERE ${object_body} IS NULL
)
SELECT copy_id, signal_name, difference, holder
FROM differences JOIN format_copies USING (copy_id)
WHERE difference IS NOT NULL
