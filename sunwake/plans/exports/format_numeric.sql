WITH numbers AS (
    SELECT id, name, value::DOUBLE AS value, if(name IN ('lat', 'lon'), 6, 2) AS decimals
    FROM telemetry_history UNPIVOT INCLUDE NULLS (value FOR name IN (${history_signals}))
)
PIVOT (SELECT id, name, ${number_text} AS text FROM numbers) ON name IN (${history_signals}) USING first(text)
