WITH history AS (
    SELECT * FROM telemetry_history
    UNION ALL
    SELECT
        (${last_history_id}) + row_number() OVER (ORDER BY received_at >= '2025-06-16 00:00:00+00', seq),
        device_id, timestamp, received_at, ${history_signals}
    FROM (${keyed_records})
    WHERE timestamp IS NOT NULL
)
SELECT *, CASE WHEN timestamp BETWEEN -62135596800000 AND 253402300799999
    THEN make_timestamp(timestamp * 1000)::DATE END AS event_date
FROM history
