WITH seeded AS (
    SELECT * FROM telemetry_latest
    UNION ALL BY NAME
    SELECT 'latest' AS id, 0 AS timestamp, now() AS updated_at, 0 AS speed, 100 AS soc, 105 AS pack_voltage
    WHERE 'latest' NOT IN (SELECT id FROM telemetry_latest)
),
filled (table_name, column_name, filled_rows) AS (
    SELECT 'latest', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM seeded) ON COLUMNS(*))
    UNION ALL
    SELECT 'history', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM telemetry_history) ON COLUMNS(*))
),
declared (table_name, column_name, ordinal, column_type, required) AS (
    FROM (VALUES
        ('latest', 'id', 0, 'string', true),
        ('latest', 'timestamp', 1, 'bigint', false),
        ('latest', 'updated_at', 2, 'timestamp', false),
        ('history', 'id', 0, 'bigint', true),
        ('history', 'device_id', 1, 'string', true),
        ('history', 'timestamp', 2, 'bigint', true),
        ('history', 'created_at', 3, 'timestamp', false))
    UNION ALL
    SELECT 'latest', lower(signal_name), 2 + row_number() OVER (ORDER BY ordinal)::INT, CASE
        WHEN data_type = 'float' THEN 'float'
        WHEN data_type = 'bool' THEN 'boolean'
        WHEN data_type IN ('uint8', 'uint16') THEN 'smallint'
        WHEN data_type IN ('int32', 'uint32') THEN 'int'
        ELSE 'bigint'
    END, false
    FROM signal_specs
    UNION ALL
    SELECT 'history', column_name, 3 + row_number() OVER ()::INT, 'float', false
    FROM (DESCRIBE SELECT ${history_signals} FROM telemetry_history)
)
SELECT * FROM declared JOIN filled USING (table_name, column_name)
