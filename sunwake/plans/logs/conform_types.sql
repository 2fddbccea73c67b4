SELECT file_id, line_no, count(reason)::INT AS bad_cells,
    (any_value(value) FILTER (name = 'timestamp'))::BIGINT AS timestamp, ${signal_arrays}
FROM (${log_cells})
GROUP BY file_id, line_no
