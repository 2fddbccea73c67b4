WITH offers AS (
    SELECT * FROM (SELECT * REPLACE (coalesce(id, 'latest') AS id) FROM initial_rows)
    ANTI JOIN telemetry_latest USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
names AS (SELECT list(lower(signal_name)) || ['timestamp', 'updated_at'] FROM signal_specs),
fields AS (
    SELECT id, name, CASE name
        WHEN 'timestamp' THEN timestamp::DOUBLE
        WHEN 'updated_at' THEN 1751328000000000
        WHEN 'speed' THEN speed
        WHEN 'soc' THEN soc
        WHEN 'pack_voltage' THEN pack_voltage
    END AS value, true AS inserted
    FROM (SELECT *, unnest((FROM names)) AS name FROM offers)
    UNION ALL
    SELECT *, false FROM (${stored_fields})
)
SELECT id, ${state_times}, inserted, ${signal_arrays}
FROM fields LEFT JOIN signal_specs ON name = lower(signal_name)
GROUP BY id, inserted
