WITH versions AS (
    SELECT seq, signal_name, device_id, value = 1 AS flag, received_at AS valid_from
    FROM (${record_values})
    WHERE data_type = 'bool' AND value IS NOT NULL
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY device_id, name ORDER BY seq)
)
SELECT *, lead(valid_from) OVER (PARTITION BY device_id, signal_name ORDER BY seq) AS valid_to FROM versions
