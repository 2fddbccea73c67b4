WITH points AS (SELECT device_id, timestamp, radians(lat::DOUBLE) AS y, radians(lon::DOUBLE) AS x FROM (${fixes})),
hops AS (
    SELECT device_id, timestamp, (timestamp - lag(timestamp) OVER device) / 1000 AS seconds,
        2 * 6371000 * asin(least(1, sqrt(
            sin((y - lag(y) OVER device) / 2) ** 2
            + cos(y) * cos(lag(y) OVER device) * sin((x - lag(x) OVER device) / 2) ** 2
        ))) AS length
    FROM points
    WINDOW device AS (PARTITION BY device_id ORDER BY timestamp)
)
SELECT device_id, ${day_ms} AS day_ms, count(*) AS fixes,
    count(*) FILTER (seconds <= 10 AND length / seconds > 100) AS jumps,
    coalesce(sum(length) FILTER (seconds <= 10 AND length / seconds <= 100), 0) AS metres
FROM hops
GROUP BY ALL
