WITH streamed AS (SELECT device_id, timestamp, seq, [${history_signals}] AS sent FROM (${record_readings})),
stored AS (SELECT device_id, timestamp, id, [${history_signals}] AS kept FROM (${history_readings}))
SELECT device_id, ${day_ms} AS day_ms,
    count(*) FILTER (id IS NULL) AS only_streamed,
    count(*) FILTER (seq IS NULL) AS only_stored,
    count(*) FILTER (sent IS NOT DISTINCT FROM kept) AS agreeing,
    count(*) FILTER (id IS NOT NULL AND seq IS NOT NULL AND sent IS DISTINCT FROM kept) AS differing
FROM streamed FULL JOIN stored USING (device_id, timestamp)
GROUP BY ALL
