WITH by_grain AS (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain, unnest([60000, 3600000, 86400000]) AS width
    FROM (${history_readings})
)
SELECT grain, device_id, timestamp - (timestamp % width + width) % width AS bucket_ms, count(*) AS readings,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed,
    max(speed) FILTER (isfinite(speed)) AS max_speed,
    min(pack_power) FILTER (isfinite(pack_power)) AS min_pack_power,
    avg(pack_power) FILTER (isfinite(pack_power)) AS mean_pack_power,
    max(pack_power) FILTER (isfinite(pack_power)) AS max_pack_power,
    arg_min(soc, timestamp) FILTER (isfinite(soc)) AS first_soc,
    arg_max(soc, timestamp) FILTER (isfinite(soc)) AS last_soc
FROM by_grain
GROUP BY ALL
