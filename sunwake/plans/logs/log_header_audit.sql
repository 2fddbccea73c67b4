WITH headers AS (
    SELECT *, list_sort(list_distinct(names)) AS each_once,
        (SELECT list(lower(signal_name)) FROM signal_specs) AS signals
    FROM (${log_headers})
)
SELECT file_id, len(names)::INT AS column_count, 'timestamp' IN names AS has_timestamp,
    len(list_filter(signals, lambda name: name NOT IN names))::INT AS missing_signals,
    list_filter(each_once, lambda name: name <> 'timestamp' AND name NOT IN signals) AS unknown_names,
    list_filter(each_once, lambda name: name IN names[list_position(names, name) + 1:]) AS repeated_names,
    len(list_filter(each_once, lambda name: name NOT IN ${history_columns}))::INT AS dropped_by_history
FROM headers
