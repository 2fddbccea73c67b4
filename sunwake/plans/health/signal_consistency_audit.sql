WITH inputs AS (
    SELECT device_id, seq, pack_power::DOUBLE AS power, motor_power::DOUBLE AS motor, pack_voltage::DOUBLE AS volts,
        pack_current::DOUBLE AS amps, motor_current::DOUBLE AS motor_amps,
        list_value(*COLUMNS('^cell_group\d+_voltage'))::DOUBLE[] AS cells
    FROM (${keyed_records})
), errors AS (
    SELECT device_id, seq, 'pack_power' AS name, power - volts * amps AS error, [power, volts, amps] AS used FROM inputs
    UNION ALL
    SELECT device_id, seq, 'motor_power', motor - volts * motor_amps, [motor, volts, motor_amps] FROM inputs
    UNION ALL
    SELECT device_id, seq, 'pack_voltage', volts - list_reduce(cells, lambda a, b: a + b), [volts] || cells FROM inputs
)
SELECT device_id, name AS signal_name, count(*) AS checked, avg(error) AS mean_error, max(abs(error)) AS max_error,
    count(*) FILTER (abs(error) > (nominal_max - nominal_min) / 100) AS mismatches,
    min(seq) FILTER (abs(error) > (nominal_max - nominal_min) / 100) AS first_seq
FROM errors JOIN signal_specs ON name = lower(signal_name)
WHERE len(list_filter(used, lambda value: isfinite(value))) = len(used)
GROUP BY device_id, name
