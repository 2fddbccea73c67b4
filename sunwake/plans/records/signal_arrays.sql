-- Aggregates that list a group's values by kind, in catalog order.
list(try_cast(value AS FLOAT) ORDER BY ordinal) FILTER (data_type = 'float') AS float_signals,
list(value <> 0 ORDER BY ordinal) FILTER (data_type = 'bool') AS bool_signals,
list(try_cast(value AS BIGINT) ORDER BY ordinal) FILTER (data_type LIKE '%int%') AS int_signals
