WITH groups AS (
    SELECT max(id) AS id, count(*) AS copies, count(DISTINCT (${history_signals})) > 1 AS conflicting
    FROM telemetry_history
    GROUP BY device_id, timestamp
)
SELECT * FROM telemetry_history JOIN groups USING (id)
