WITH trips AS (
    SELECT signal_name, value, (${number_text})::FLOAT::DOUBLE AS returned
    FROM (SELECT *, 2 AS decimals FROM (${record_values}))
    WHERE data_type = 'float' AND isfinite(value)
)
SELECT signal_name, count(value) AS checked, count(*) FILTER (value <> returned) AS changed,
    max(abs(value - returned)) AS max_error,
    count(DISTINCT value) AS distinct_before, count(DISTINCT returned) AS distinct_after
FROM signal_specs LEFT JOIN trips USING (signal_name)
WHERE data_type = 'float'
GROUP BY signal_name
