SELECT *, row_number() OVER (ORDER BY timestamp DESC, id DESC)::INT AS place
FROM telemetry_history
QUALIFY place <= 100
