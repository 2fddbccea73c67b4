WITH writes AS (SELECT id, name, value, if(value IS NULL, NULL, seq) AS turn FROM (${record_fields}))
${state_after_writes}
