-- Aggregates that pick the two times out of the fields of a state row.
(any_value(value) FILTER (name = 'timestamp'))::BIGINT AS timestamp,
make_timestamptz((any_value(value) FILTER (name = 'updated_at'))::BIGINT) AS updated_at
