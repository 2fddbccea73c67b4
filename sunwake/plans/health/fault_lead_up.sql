WITH readings AS (${record_readings}),
trips AS (
    SELECT seq, device_id, timestamp
    FROM readings
    WHERE bps_fault IS NOT NULL
    QUALIFY bps_fault AND NOT lag(bps_fault) OVER (PARTITION BY device_id ORDER BY timestamp)
)
SELECT t.*, count(r.seq) AS records,
    max(pack_temp) FILTER (isfinite(pack_temp)) AS max_pack_temp,
    max(pack_current) FILTER (isfinite(pack_current)) AS max_pack_current,
    min(pack_voltage) FILTER (isfinite(pack_voltage)) AS min_pack_voltage,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM trips t
LEFT JOIN readings r ON r.device_id = t.device_id AND r.timestamp BETWEEN t.timestamp - 30000 AND t.timestamp - 1
GROUP BY ALL
