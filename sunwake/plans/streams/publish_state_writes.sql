WITH offers AS (
    SELECT * FROM (SELECT * REPLACE (coalesce(id, 'latest') AS id) FROM initial_rows)
    ANTI JOIN telemetry_latest USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
accepted AS (${accepted_requests}),
writes AS (
    SELECT id, unnest(['timestamp', 'updated_at', 'speed', 'soc', 'pack_voltage']) AS name,
        unnest([timestamp::DOUBLE, 1751328000000000, speed, soc, pack_voltage]) AS value, [1, seq] AS turn
    FROM offers
    UNION ALL
    SELECT id, name, arg_max(value, seq), [2, max(seq)]
    FROM (${record_fields}) GROUP BY id, name HAVING count(value) > 0
    UNION ALL
    SELECT id, name, number, [3, seq] FROM accepted JOIN (${request_values}) USING (seq)
    UNION ALL
    SELECT id, 'updated_at', epoch_us(received_at), [3, seq] FROM accepted
)
SELECT ['seed', 'merge', 'request'][turn[1]] AS writer, turn[2] AS seq, * EXCLUDE turn
FROM (${state_after_each_write})
