-- The export text of a float's value with the given decimals.
CASE
    WHEN isnan(value) THEN 'NaN'
    WHEN isinf(value) THEN if(value < 0, '-Infinity', 'Infinity')
    WHEN value = floor(value) THEN if(value < 0, '-', '') || abs(value)::UHUGEINT::VARCHAR
    ELSE if(value < 0, '-', '') || regexp_replace(
        printf('%020d', round(abs(value) * 10 ** decimals)::BIGINT), '^0*(\d+)(\d{' || decimals || '})\z', '\1.\2')
END
