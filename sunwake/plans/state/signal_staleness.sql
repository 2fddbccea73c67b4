WITH marked AS (
    SELECT *, max(seq) FILTER (value IS NOT NULL) OVER (PARTITION BY device_id, name) AS last_seq
    FROM (${record_values})
)
SELECT device_id, signal_name, last_seq,
    any_value(received_at) FILTER (seq = last_seq) AS supplied_at,
    count(*) FILTER (last_seq IS NULL OR seq > last_seq) AS records_since,
    epoch_us(arg_max(received_at, seq)) // 1000 - epoch_us(supplied_at) // 1000 AS age_ms
FROM marked
GROUP BY device_id, signal_name, last_seq
