-- The last record of each device and timestamp.
SELECT * FROM (${keyed_records})
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY seq DESC) = 1
