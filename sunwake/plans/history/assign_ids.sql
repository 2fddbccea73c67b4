SELECT (${last_history_id}) + row_number() OVER (ORDER BY seq) AS id, device_id, seq, timestamp
FROM (${keyed_records})
WHERE timestamp IS NOT NULL
