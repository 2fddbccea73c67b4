-- The state rows after writes (id, name, value, turn). A null turn comes before all others.
SELECT id, ${state_times}, ${signal_arrays}
FROM (SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY id, name ORDER BY turn DESC NULLS LAST) = 1)
LEFT JOIN signal_specs ON name = lower(signal_name)
GROUP BY id
