WITH supplied AS (
    SELECT device_id, timestamp, arg_max(COLUMNS(['pack_temp', 'mppt_power_out', 'mcc_state', 'bps_fault']), seq)
    FROM (${keyed_records})
    GROUP BY device_id, timestamp
)
SELECT telemetry_history.*, pack_temp, mppt_power_out, mcc_state, bps_fault
FROM telemetry_history LEFT JOIN supplied USING (device_id, timestamp)
