-- The readings that have a position.
SELECT * FROM (${history_readings})
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
