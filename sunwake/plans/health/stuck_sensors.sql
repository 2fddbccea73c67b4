WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, name ORDER BY timestamp)
        - row_number() OVER (PARTITION BY device_id, name, value ORDER BY timestamp) AS run
    FROM (${record_values}) SEMI JOIN (${record_readings}) USING (seq)
    WHERE unit = 'degC' AND isfinite(value)
)
SELECT device_id, signal_name, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS readings,
    value::FLOAT AS stuck_value
FROM numbered
GROUP BY device_id, signal_name, value, run
HAVING count(*) >= 20
