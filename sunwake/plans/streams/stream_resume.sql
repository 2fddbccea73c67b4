WITH given AS (${request_values}),
accepted AS (${accepted_requests}),
writes AS (
    SELECT id, name, number AS value, [1, seq] AS turn FROM accepted JOIN given USING (seq)
    UNION ALL
    SELECT id, 'updated_at', epoch_us(received_at), [1, seq] FROM accepted
    UNION ALL
    SELECT *, [0] FROM (${stored_fields})
    UNION ALL
    SELECT id, unnest((SELECT list(lower(signal_name)) FROM signal_specs)), NULL, NULL
    FROM (SELECT DISTINCT id FROM accepted)
)
${state_after_writes}
