WITH beats AS (
    SELECT device_id, signal_name, value, lag(value) OVER board AS value_before,
        least(coalesce(lead(timestamp) OVER board - timestamp, 0), 10000) AS lasts_ms
    FROM (${record_values})
    WHERE data_type = 'bool' AND contains(name, 'heartbeat') AND value IS NOT NULL AND timestamp IS NOT NULL
    WINDOW board AS (PARTITION BY device_id, name ORDER BY timestamp, seq)
)
SELECT device_id, signal_name,
    sum(if(value = 1, lasts_ms, 0))::BIGINT AS up_ms, sum(if(value = 0, lasts_ms, 0))::BIGINT AS down_ms,
    count(*) FILTER (value < value_before) AS drops, up_ms / nullif(up_ms + down_ms, 0) AS uptime
FROM beats
GROUP BY device_id, signal_name
