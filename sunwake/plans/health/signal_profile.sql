SELECT signal_name, unit, count(value) AS supplied, count(value) - count(usable) AS non_finite,
    min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value, stddev_samp(usable) AS std_dev
FROM signal_specs
LEFT JOIN (SELECT signal_name, value, if(isfinite(value), value, NULL) AS usable FROM (${record_values}))
    USING (signal_name)
GROUP BY ALL
