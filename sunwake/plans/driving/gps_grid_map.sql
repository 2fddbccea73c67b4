SELECT floor(lat::DOUBLE * 1000)::INT AS cell_y, floor(lon::DOUBLE * 1000)::INT AS cell_x,
    count(*) AS readings, count(DISTINCT device_id) AS devices,
    avg(speed) FILTER (isfinite(speed)) AS mean_speed,
    avg(motor_power) FILTER (isfinite(motor_power)) AS mean_motor_power,
    avg(elev) FILTER (isfinite(elev)) AS mean_elev
FROM (${fixes})
GROUP BY ALL
