WITH numbered AS (
    SELECT *, count(*) FILTER (value = 0) OVER flag AS run, lead(timestamp) OVER flag AS next_ms
    FROM (${fault_values})
    WHERE timestamp IS NOT NULL
    WINDOW flag AS (PARTITION BY device_id, name ORDER BY timestamp, seq)
)
SELECT signal_name, first(seq ORDER BY timestamp, seq) AS first_seq, device_id, min(timestamp) AS start_ms,
    max(timestamp) AS last_ms, last(next_ms ORDER BY timestamp, seq) AS cleared_ms, count(*) AS records
FROM numbered
WHERE value = 1
GROUP BY device_id, signal_name, run
