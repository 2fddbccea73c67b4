WITH judged AS (
    SELECT id, signal_name, device_id, timestamp, spike_value,
        quantile_disc(spike_value, 0.5) OVER seven AS local_median
    FROM (${history_readings}) UNPIVOT (spike_value FOR signal_name IN (speed, soc, pack_voltage, pack_current))
    WHERE isfinite(spike_value)
    WINDOW seven AS (PARTITION BY device_id, signal_name ORDER BY timestamp ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER seven = 7
)
SELECT judged.*
FROM judged JOIN signal_specs USING (signal_name)
WHERE abs(spike_value::DOUBLE - local_median::DOUBLE) > (nominal_max - nominal_min) / 2
