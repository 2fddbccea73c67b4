-- Each value that has a nominal range to be held against, and on which side of it the value lies.
SELECT *,
    value < if(data_type = 'float', nominal_min::FLOAT, nominal_min) AS is_below,
    value > if(data_type = 'float', nominal_max::FLOAT, nominal_max) AS is_above
FROM (${record_values})
WHERE NOT isnan(value) AND (data_type = 'bool' OR nominal_min <> 0 OR nominal_max <> 0)
