SELECT * FROM telemetry_history WHERE timestamp >= 1749384000000 AND timestamp < 1749988800000
