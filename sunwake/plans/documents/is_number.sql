json_type(item) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
