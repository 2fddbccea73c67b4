SELECT seq, device_id, timestamp, received_at, ${history_signals} FROM sensor_records
