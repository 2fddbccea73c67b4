WITH steps AS (
    SELECT *, lead(timestamp) OVER device AS next_ms, lead(lap_count) OVER device AS next_count,
        lap_count <> lag(lap_count) OVER device OR timestamp - lag(timestamp) OVER device > 300000 AS opens
    FROM (${record_readings})
    WHERE lap_count IS NOT NULL
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
),
laps AS (
    SELECT device_id, min(timestamp) AS start_ms, lap_count, max(next_ms) - min(timestamp) AS lap_ms,
        avg(speed) FILTER (isfinite(speed)) AS mean_speed,
        avg(pack_power) FILTER (isfinite(pack_power)) AS mean_pack_power
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY timestamp) AS run FROM steps)
    GROUP BY device_id, run, lap_count
    HAVING last(next_count = lap_count::BIGINT + 1 AND next_ms - timestamp <= 300000 ORDER BY timestamp)
)
SELECT *, rank() OVER (PARTITION BY device_id ORDER BY lap_ms) AS lap_rank FROM laps
