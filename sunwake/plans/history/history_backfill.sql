SELECT (${last_history_id}) + row_number() OVER (ORDER BY seq) AS id,
    device_id, timestamp, received_at AS created_at, ${history_signals}
FROM (${record_readings}) ANTI JOIN telemetry_history USING (device_id, timestamp)
