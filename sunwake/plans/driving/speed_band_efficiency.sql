SELECT device_id, (floor(speed::DOUBLE / 5) * 5)::INT AS band_mph, count(*) AS readings,
    sum(motor_power) / sum(speed) AS wh_per_mile,
    sum(sum(motor_power)) OVER band / sum(sum(speed)) OVER band AS fleet_wh_per_mile
FROM (${history_readings})
WHERE speed >= 5 AND speed < 100 AND isfinite(motor_power)
GROUP BY device_id, band_mph
WINDOW band AS (PARTITION BY band_mph)
