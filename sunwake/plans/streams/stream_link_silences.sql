SELECT device_id, received_at AS last_heard,
    lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT device_id, received_at FROM (${keyed_records}))
QUALIFY epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at) > 30000000
