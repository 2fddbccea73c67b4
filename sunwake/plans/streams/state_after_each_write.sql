-- The state row after each turn of the writes (id, name, value, turn), which start from the stored state.
WITH names AS (SELECT unnest(list(lower(signal_name)) || ['timestamp', 'updated_at']) AS name FROM signal_specs),
cells AS (
    SELECT id, name, turn, if(supplied, {'value': value}, NULL) AS cell
    FROM (SELECT DISTINCT id, turn FROM writes) CROSS JOIN names
    LEFT JOIN (SELECT *, true AS supplied FROM writes) USING (id, turn, name)
    UNION ALL
    SELECT id, name, NULL, {'value': value} FROM (${stored_fields})
),
running AS (
    SELECT id, name, turn, row_number() OVER field = 1 AS is_new,
        (last_value(cell IGNORE NULLS) OVER field).value AS value
    FROM cells
    WINDOW field AS (PARTITION BY id, name ORDER BY turn NULLS FIRST)
)
SELECT turn, if(is_new, 'INSERT', 'UPDATE') AS change_type, id, ${state_times}, ${signal_arrays}
FROM running LEFT JOIN signal_specs ON name = lower(signal_name)
WHERE turn IS NOT NULL
GROUP BY turn, is_new, id
