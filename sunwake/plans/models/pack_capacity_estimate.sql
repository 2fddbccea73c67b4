WITH steps AS (
    SELECT device_id, timestamp, soc::DOUBLE AS soc, adaptive_total_capacity,
        timestamp - lag(timestamp) OVER device AS step_ms,
        if(step_ms <= 10000, (pack_current::DOUBLE + lag(pack_current) OVER device) / 2 * step_ms / 3600000, 0) AS step
    FROM (${record_readings})
    WHERE soc BETWEEN 0 AND 100 AND pack_current BETWEEN -100 AND 100
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
),
running AS (
    SELECT *, sum(step) OVER (PARTITION BY device_id, stretch ORDER BY timestamp) AS drawn
    FROM (
        SELECT *, count(*) FILTER (step_ms > 10000) OVER (PARTITION BY device_id ORDER BY timestamp) AS stretch
        FROM steps
    )
),
centred AS (
    SELECT *, drawn - avg(drawn) OVER whole AS x, soc - avg(soc) OVER whole AS y, soc - min(soc) OVER whole AS span
    FROM running
    WINDOW whole AS (PARTITION BY device_id, stretch)
)
SELECT device_id, count(*) AS readings, count(DISTINCT stretch) AS stretches,
    if(sum(x * y) < 0 AND max(span) >= 0.5, -100 * sum(x * x) / sum(x * y), NULL) AS capacity_ah,
    arg_max(adaptive_total_capacity, timestamp) FILTER (isfinite(adaptive_total_capacity)) AS reported_ah
FROM centred
GROUP BY device_id
