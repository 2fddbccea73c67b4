SELECT device_id, timestamp // 30000 * 30000 - shift AS window_start_ms, count(*) AS records,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed,
    max(pack_temp) FILTER (isfinite(pack_temp)) AS max_pack_temp,
    min(soc) FILTER (isfinite(soc)) AS min_soc,
    avg(pack_power) FILTER (isfinite(pack_power)) AS mean_pack_power
FROM (SELECT *, unnest([0, 30000]) AS shift FROM (${timely_records}))
GROUP BY ALL
