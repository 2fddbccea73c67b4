SELECT row_number() OVER (ORDER BY seq) AS id, device_id, timestamp, received_at AS created_at, ${history_signals}
FROM (${keyed_records})
WHERE timestamp IS NOT NULL
