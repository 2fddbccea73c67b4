WITH per_record AS (
    SELECT device_id, seq, split_part(group_label, ';', 1) AS category,
        regexp_extract(group_label, ';(.*)', 1) AS subsystem, count(*)::INT AS signals, count(value) AS filled
    FROM (${record_values})
    GROUP BY ALL
)
SELECT device_id, category, subsystem, signals, count(*) AS records,
    count(*) FILTER (filled = 0) AS silent_records, count(*) FILTER (filled = signals) AS complete_records,
    sum(filled) / sum(signals) AS coverage
FROM per_record
GROUP BY ALL
