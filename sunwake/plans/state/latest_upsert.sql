WITH writes AS (
    SELECT id, name, value, if(value IS NULL, NULL, [1, seq]) AS turn FROM (${record_fields})
    UNION ALL
    SELECT *, [0] FROM (${stored_fields})
)
${state_after_writes}
