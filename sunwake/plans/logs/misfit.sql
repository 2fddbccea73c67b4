-- Why a number doesn't fit the stored type of data_type; null if it does.
CASE
    WHEN data_type = 'bool' THEN if(number IN (0, 1), NULL, 'not_boolean')
    WHEN data_type = 'float' THEN if(abs(number) >= 2 ** 128 - 2 ** 103, 'overflow', NULL)
    WHEN number <> floor(number) THEN 'fraction'
    WHEN data_type IN ('uint8', 'uint16') AND try_cast(number AS SMALLINT) IS NULL THEN 'overflow'
    WHEN data_type IN ('int32', 'uint32') AND try_cast(number AS INT) IS NULL THEN 'overflow'
    WHEN try_cast(number AS BIGINT) IS NULL THEN 'overflow'
END
