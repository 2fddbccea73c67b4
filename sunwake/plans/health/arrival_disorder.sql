WITH marked AS (
    SELECT device_id, seq, timestamp, epoch_us(received_at) // 1000 - timestamp AS delay_ms,
        timestamp < max(timestamp) OVER (PARTITION BY device_id ORDER BY seq) AS is_behind,
        timestamp IS NOT NULL AND seq > min(seq) OVER (PARTITION BY device_id, timestamp) AS is_resent
    FROM (${keyed_records})
)
SELECT device_id, count(*) AS records, count(*) - count(timestamp) AS untimed,
    count(*) FILTER (is_behind) AS out_of_order, count(*) FILTER (is_resent) AS resent,
    count(*) FILTER (delay_ms > 60000) AS late, max(delay_ms) AS max_delay_ms,
    coalesce(arg_max(is_behind, seq), false) AS state_behind
FROM marked
GROUP BY device_id
