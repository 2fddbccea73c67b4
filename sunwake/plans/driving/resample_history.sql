WITH spans AS (
    SELECT device_id, name, timestamp AS t0, value::DOUBLE AS v0,
        lead(timestamp) OVER signal AS t1, lead(value::DOUBLE) OVER signal AS v1
    FROM (${history_readings})
    UNPIVOT (value FOR name IN (speed, soc, pack_voltage, pack_current, pack_power, motor_power))
    WHERE isfinite(value)
    WINDOW signal AS (PARTITION BY device_id, name ORDER BY timestamp)
),
points AS (
    SELECT device_id, t0 AS second_ms, name, v0 AS value FROM spans WHERE t0 % 1000 = 0
    UNION ALL
    SELECT device_id, t, name, v0 + (v1 - v0) * (t - t0) / (t1 - t0)
    FROM (SELECT *, (t0 // 1000 + unnest(range(12))) * 1000 AS t FROM spans WHERE t1 - t0 <= 10000)
    WHERE t0 < t AND t < t1
)
PIVOT points ON name IN (speed, soc, pack_voltage, pack_current, pack_power, motor_power) USING first(value)
