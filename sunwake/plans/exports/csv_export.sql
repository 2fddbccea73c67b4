SELECT seq, device_id,
    concat(timestamp, ',', string_agg(coalesce(${number_text}, ''), ',' ORDER BY ordinal)) AS line_text
FROM (SELECT *, 2 AS decimals FROM (${record_values}))
GROUP BY seq, device_id, timestamp
