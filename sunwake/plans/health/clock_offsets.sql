WITH clocked AS (
    SELECT *, tstamp_unix - timestamp AS offset_ms, (tstamp_unix % 86400000 + 86400000) % 86400000 AS of_day
    FROM (${keyed_records})
    WHERE timestamp IS NOT NULL AND tstamp_unix IS NOT NULL
)
SELECT device_id, count(*) AS records, min(offset_ms) AS min_offset_ms,
    list(offset_ms ORDER BY offset_ms)[(count(*) + 1) // 2] AS median_offset_ms, max(offset_ms) AS max_offset_ms,
    count(*) FILTER (
        tstamp_hr <> of_day // 3600000 OR tstamp_mn <> of_day // 60000 % 60
        OR tstamp_sc <> of_day // 1000 % 60 OR tstamp_ms <> of_day % 1000
    ) AS field_mismatches
FROM clocked
GROUP BY device_id
