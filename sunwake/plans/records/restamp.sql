WITH stamped AS (
    SELECT seq, device_id, timestamp AS old_timestamp,
        1751328000000 + 1000 * (row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1) AS timestamp
    FROM (${keyed_records})
)
SELECT *, strftime(make_timestamp(timestamp * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_time FROM stamped
