WITH filled AS (
    SELECT seq, ordinal, data_type, value IS NULL AS was_null, coalesce(value, CASE
        WHEN data_type <> 'bool' THEN nominal_min
        WHEN regexp_matches(name, 'fault|failsafe') THEN 0
        WHEN regexp_matches(name, 'heartbeat|enabled|contactor') THEN 1
        ELSE nominal_min
    END) AS value
    FROM (${record_values})
)
SELECT seq, device_id, timestamp, count(*) FILTER (was_null)::INT AS filled_signals, ${signal_arrays}
FROM filled JOIN (SELECT seq, device_id, timestamp FROM sensor_records) USING (seq)
GROUP BY seq, device_id, timestamp
