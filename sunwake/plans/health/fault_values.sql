-- The supplied values of the fault and failsafe flags.
SELECT * FROM (${record_values})
WHERE data_type = 'bool' AND regexp_matches(name, 'fault|failsafe') AND value IS NOT NULL
