-- Each log record as a history load reads it, and whether it is good.
SELECT file_id, line_no,
    try_cast(any_value(value) FILTER (name = 'timestamp') AS BIGINT) AS timestamp,
    count(reason) = 0 AND timestamp IS NOT NULL AS good,
    (any_value(value) FILTER (name = 'speed'))::FLOAT AS speed,
    (any_value(value) FILTER (name = 'soc'))::FLOAT AS soc,
    (any_value(value) FILTER (name = 'pack_voltage'))::FLOAT AS pack_voltage,
    (any_value(value) FILTER (name = 'pack_current'))::FLOAT AS pack_current,
    (any_value(value) FILTER (name = 'pack_power'))::FLOAT AS pack_power,
    (any_value(value) FILTER (name = 'motor_power'))::FLOAT AS motor_power,
    (any_value(value) FILTER (name = 'lat'))::FLOAT AS lat,
    (any_value(value) FILTER (name = 'lon'))::FLOAT AS lon,
    (any_value(value) FILTER (name = 'elev'))::FLOAT AS elev
FROM (${log_cells})
WHERE name IN ${history_columns}
GROUP BY file_id, line_no
