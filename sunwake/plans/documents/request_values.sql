-- Each value that a request gives for the timestamp or a signal, and why it cannot be stored, if so.
WITH given AS (
    SELECT seq, name, data_type, json_kind, CASE
        WHEN ${is_number} THEN (item ->> '$')::DOUBLE
        WHEN data_type = 'bool' AND (item ->> '$') IN ('true', 'false') THEN ((item ->> '$') = 'true')::DOUBLE
    END AS number
    FROM (${request_fields}) LEFT JOIN signal_specs ON name = lower(signal_name)
    WHERE name = 'timestamp' OR data_type IS NOT NULL
)
SELECT seq, name, number,
    CASE WHEN json_kind = 'NULL' THEN NULL WHEN number IS NULL THEN 'not_a_number' ELSE ${misfit} END AS reason
FROM given
