WITH steps AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) - timestamp AS step_ms,
        if(step_ms <= 10000, step_ms, 0) AS lasts_ms, lasts_ms / 3600000 AS hours
    FROM (${record_readings})
)
SELECT device_id, ${day_ms} AS day_ms, sum(lasts_ms)::BIGINT AS logged_ms,
    sum(if(isfinite(mppt_power_out), mppt_power_out * hours, 0)) AS solar_wh,
    sum(if(isfinite(motor_power) AND motor_power > 0, motor_power * hours, 0)) AS drive_wh,
    sum(if(isfinite(motor_power) AND motor_power < 0, -motor_power * hours, 0)) AS regen_wh,
    sum(if(isfinite(pack_power), pack_power * hours, 0)) AS pack_wh
FROM steps
GROUP BY ALL
