WITH steps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS step_ms
    FROM (${timely_records})
),
numbered AS (
    SELECT *, count(*) FILTER (step_ms > 300000) OVER (PARTITION BY device_id ORDER BY timestamp) AS drive
    FROM steps
)
SELECT device_id, min(timestamp) AS start_ms, max(timestamp) AS end_ms, count(*) AS records,
    count(*) FILTER (bps_fault) AS fault_records,
    max(speed) FILTER (isfinite(speed)) AS max_speed, min(soc) FILTER (isfinite(soc)) AS min_soc
FROM numbered
GROUP BY device_id, drive
