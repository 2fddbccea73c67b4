WITH covered AS (
    SELECT request_id, h.*
    FROM read_requests r JOIN telemetry_history h ON h.device_id = coalesce(r.device_id, 'latest')
    WHERE (start_ms IS NULL OR timestamp >= start_ms) AND (end_ms IS NULL OR timestamp < end_ms)
)
SELECT request_id, count(id) AS readings, min(timestamp) AS first_ms, max(timestamp) AS last_ms,
    max(speed) FILTER (isfinite(speed)) AS max_speed,
    min(soc) FILTER (isfinite(soc)) AS min_soc,
    avg(pack_power) FILTER (isfinite(pack_power)) AS mean_pack_power
FROM read_requests LEFT JOIN covered USING (request_id)
GROUP BY request_id
