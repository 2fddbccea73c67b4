-- One row per record and field of the state, with its value as a double, or null.
SELECT id, name, value, seq
FROM (
    SELECT seq, device_id AS id, epoch_us(received_at)::DOUBLE AS updated_at,
        COLUMNS(* EXCLUDE (seq, device_id, received_at))::DOUBLE
    FROM (${keyed_records})
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (seq, id))))
