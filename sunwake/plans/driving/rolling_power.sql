SELECT id, device_id, timestamp, count(*) OVER past AS readings,
    avg(speed) FILTER (isfinite(speed)) OVER past AS mean_speed,
    avg(pack_power) FILTER (isfinite(pack_power)) OVER past AS mean_pack_power,
    max(pack_power) FILTER (isfinite(pack_power)) OVER past AS max_pack_power
FROM (${history_readings})
WINDOW past AS (PARTITION BY device_id ORDER BY timestamp RANGE 59999 PRECEDING)
