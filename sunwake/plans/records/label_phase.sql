SELECT seq, device_id, row_number() OVER (PARTITION BY device_id ORDER BY seq) - 1 AS position, CASE
    WHEN position < 3 THEN 'idle'
    WHEN position < 10 THEN 'accelerate'
    WHEN position < 20 THEN 'cruise'
    WHEN position < 27 THEN 'decelerate'
    ELSE 'idle'
END AS phase
FROM (${keyed_records})
