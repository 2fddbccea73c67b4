WITH steps AS (
    SELECT *, timestamp - lag(timestamp) OVER device AS step_ms, (speed::DOUBLE + lag(speed) OVER device) / 2 AS mph
    FROM (${history_readings})
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (step_ms > 300000) OVER (PARTITION BY device_id ORDER BY timestamp) AS drive_no
    FROM steps
)
SELECT device_id, drive_no, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS readings,
    count(*) FILTER (step_ms BETWEEN 10001 AND 300000) AS gaps,
    coalesce(sum(mph * step_ms / 3600000) FILTER (step_ms <= 10000 AND isfinite(mph)), 0) AS miles,
    max(speed) FILTER (isfinite(speed)) AS max_speed,
    arg_min(soc::DOUBLE, timestamp) FILTER (isfinite(soc)) - arg_max(soc::DOUBLE, timestamp) FILTER (isfinite(soc))
        AS soc_used
FROM numbered
GROUP BY ALL
