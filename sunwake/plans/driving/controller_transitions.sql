WITH steps AS (
    SELECT device_id, lag(mcc_state) OVER device AS from_state, mcc_state AS to_state,
        timestamp - lag(timestamp) OVER device AS step_ms
    FROM (${record_readings})
    WHERE mcc_state IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT device_id) AS devices,
    sum(step_ms)::BIGINT AS total_ms, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS probability
FROM steps
WHERE step_ms <= 10000
GROUP BY from_state, to_state
