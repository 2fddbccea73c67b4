WITH seen AS (
    SELECT request_id, seq, ${history_signals}
    FROM read_requests q JOIN (${keyed_records}) r ON r.device_id = coalesce(q.device_id, 'latest')
    WHERE end_ms IS NULL OR epoch_us(received_at) < end_ms::HUGEINT * 1000
)
SELECT request_id, max(seq) AS last_seq, arg_max(COLUMNS(* EXCLUDE (request_id, seq)), seq)
FROM (SELECT request_id FROM read_requests) LEFT JOIN seen USING (request_id)
GROUP BY request_id
