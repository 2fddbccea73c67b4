WITH cells AS (
    SELECT device_id, seq, regexp_extract(name, '\d+')::INT AS cell_group, value,
        max(value) OVER (PARTITION BY seq) - value AS shortfall,
        row_number() OVER (PARTITION BY seq ORDER BY value, cell_group) = 1 AS is_lowest
    FROM (${record_values})
    WHERE name LIKE 'cell_group%voltage' AND isfinite(value)
    QUALIFY count(*) OVER (PARTITION BY seq) = 31
)
SELECT device_id, cell_group, count(*) AS records, min(value)::FLOAT AS min_voltage,
    avg(shortfall) AS mean_shortfall, max(shortfall) AS max_shortfall, count(*) FILTER (is_lowest) AS times_lowest
FROM cells
GROUP BY ALL
