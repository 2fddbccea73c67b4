SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC)::INT AS place
FROM (${history_readings})
QUALIFY place <= 30
