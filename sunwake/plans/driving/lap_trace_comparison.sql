WITH steps AS (
    SELECT device_id, timestamp, lap_count, lead(timestamp) OVER device AS next_ms,
        lead(lap_count) OVER device AS next_count, (speed::DOUBLE + lead(speed) OVER device) / 2 AS mean_speed,
        timestamp - lag(timestamp) OVER device > 300000 AS opens_drive,
        opens_drive OR lap_count <> lag(lap_count) OVER device AS opens_lap
    FROM (${record_readings})
    WHERE lap_count IS NOT NULL AND speed BETWEEN 0 AND 100
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, mean_speed * (next_ms - timestamp) AS step, count(*) FILTER (opens_drive) OVER device AS drive,
        count(*) FILTER (opens_lap) OVER device AS lap
    FROM steps
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
),
laps AS (
    SELECT device_id, drive, lap, min(timestamp) AS start_ms, max(next_ms) - min(timestamp) AS lap_ms,
        sum(step) AS distance
    FROM numbered
    GROUP BY device_id, drive, lap
    HAVING distance > 0
        AND last(next_count = lap_count::BIGINT + 1 AND next_ms - timestamp <= 300000 ORDER BY timestamp)
),
marks AS (
    SELECT device_id, drive, start_ms, lap_ms, pct::INT AS distance_pct,
        arg_min(next_ms - start_ms - (covered - distance * pct / 100) / mean_speed, timestamp) AS elapsed_ms
    FROM (SELECT *, sum(step) OVER (PARTITION BY device_id, lap ORDER BY timestamp) AS covered FROM numbered)
    JOIN laps USING (device_id, drive, lap), range(5, 100, 5) AS percentages(pct)
    WHERE step > 0 AND covered >= distance * pct / 100
    GROUP BY ALL
)
SELECT device_id, start_ms, distance_pct, elapsed_ms, first_value(start_ms) OVER fastest AS best_start_ms,
    first_value(elapsed_ms) OVER fastest AS best_elapsed_ms
FROM marks
WINDOW fastest AS (PARTITION BY device_id, drive, distance_pct ORDER BY lap_ms, start_ms)
