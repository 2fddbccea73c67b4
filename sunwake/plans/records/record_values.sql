-- One row per record and catalog signal, with its value as a double, or null.
SELECT seq, device_id, timestamp, received_at, name, value, signal_specs.*
FROM (
    SELECT seq, device_id, timestamp, received_at,
        COLUMNS(* EXCLUDE (seq, device_id, timestamp, received_at))::DOUBLE
    FROM (${keyed_records})
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (seq, device_id, timestamp, received_at))))
JOIN signal_specs ON name = lower(signal_name)
