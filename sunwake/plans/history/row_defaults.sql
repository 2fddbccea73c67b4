SELECT seq, device_id, timestamp, received_at AS created_at FROM (${keyed_records})
