-- One row per stored state row and field, with its value as a double, or null.
SELECT id, name, value
FROM (
    SELECT id, epoch_us(updated_at)::DOUBLE AS updated_at, COLUMNS(* EXCLUDE (id, updated_at))::DOUBLE
    FROM telemetry_latest
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE id)))
