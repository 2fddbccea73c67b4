-- Records with the default device filled in.
SELECT * REPLACE (coalesce(device_id, 'latest') AS device_id) FROM sensor_records
