WITH merged AS (
    SELECT device_id AS id, arg_max(received_at, seq) AS updated_at,
        arg_max(speed, seq) FILTER (speed IS NOT NULL) AS speed, arg_max(soc, seq) FILTER (soc IS NOT NULL) AS soc
    FROM (${keyed_records})
    GROUP BY ALL
), states AS (
    SELECT 'before' AS stage, id AS device_id, true AS stored, updated_at, speed, soc FROM telemetry_latest
    UNION ALL
    SELECT 'after', id, true, coalesce(merged.updated_at, old.updated_at), coalesce(merged.speed, old.speed),
        coalesce(merged.soc, old.soc)
    FROM telemetry_latest old FULL JOIN merged USING (id)
), weeks AS (
    SELECT stage, device_id, count(*) AS readings, max(timestamp) AS last_ms,
        max(speed) FILTER (isfinite(speed)) AS max_speed
    FROM (
        SELECT unnest(['before', 'after']) AS stage, device_id, timestamp, speed FROM telemetry_history
        UNION ALL
        SELECT 'after', device_id, timestamp, speed FROM (${keyed_records})
    )
    WHERE timestamp >= 1749384000000 AND timestamp < 1749988800000
    GROUP BY ALL
)
SELECT stage, device_id, stored IS NOT NULL AS in_state, updated_at, speed, soc, coalesce(readings, 0) AS readings,
    last_ms, max_speed
FROM states FULL JOIN weeks USING (stage, device_id)
