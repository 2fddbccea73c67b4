SELECT coalesce(max(id), 0) FROM telemetry_history
