-- The last history row of each device and timestamp.
SELECT * FROM telemetry_history
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY id DESC) = 1
