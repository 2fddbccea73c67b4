SELECT seq, device_id, timestamp, received_at, ${history_signals}
FROM (${keyed_records})
QUALIFY timestamp IS NULL OR seq = min(seq) OVER (PARTITION BY device_id, timestamp)
