WITH raised AS (
    SELECT seq, device_id, signal_name, count(*) OVER (PARTITION BY signal_name) AS total
    FROM (${fault_values})
    WHERE value = 1
)
SELECT a.signal_name AS signal_a, b.signal_name AS signal_b, count(*) AS together,
    count(DISTINCT a.device_id) AS devices, count(*) / (any_value(a.total + b.total) - count(*)) AS overlap
FROM raised a JOIN raised b ON a.seq = b.seq AND a.signal_name < b.signal_name
GROUP BY ALL
