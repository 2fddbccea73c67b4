SELECT 'telemetry_latest' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE telemetry_latest))::INT AS column_count, max(updated_at) AS last_update
FROM telemetry_latest
UNION ALL
SELECT 'telemetry_history', count(*), (SELECT count(*) FROM (DESCRIBE telemetry_history))::INT, max(created_at)
FROM telemetry_history
