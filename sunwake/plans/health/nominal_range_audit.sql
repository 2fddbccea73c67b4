SELECT device_id, signal_name, count(*) AS checked, count(*) FILTER (is_below) AS below,
    count(*) FILTER (is_above) AS above, min(seq) FILTER (is_below OR is_above) AS first_seq
FROM (${range_checks})
GROUP BY ALL
HAVING first_seq IS NOT NULL
