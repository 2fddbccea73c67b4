SELECT seq, signal_name, device_id, if(is_below OR is_above, 'raised', 'cleared') AS alert, value AS signal_value
FROM (${range_checks})
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY device_id, name ORDER BY seq)
