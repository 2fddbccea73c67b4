WITH running AS (
    SELECT id, name, seq, row_number() OVER field = 1 AS is_new, last_value(value IGNORE NULLS) OVER field AS value
    FROM (FROM (${record_fields}) UNION ALL SELECT *, NULL FROM (${stored_fields}))
    WINDOW field AS (PARTITION BY id, name ORDER BY seq NULLS FIRST)
)
SELECT seq, if(is_new, 'INSERT', 'UPDATE') AS change_type, id, ${state_times}, ${signal_arrays}
FROM running LEFT JOIN signal_specs ON name = lower(signal_name)
WHERE seq IS NOT NULL
GROUP BY seq, is_new, id
