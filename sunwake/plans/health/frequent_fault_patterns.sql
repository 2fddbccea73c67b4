WITH patterns AS (
    SELECT string_agg(signal_name, ',' ORDER BY ordinal) AS pattern
    FROM (${fault_values})
    WHERE value = 1
    GROUP BY seq
)
SELECT pattern, count(*) AS records, (SELECT count(*) FROM patterns) AS faulty_records
FROM patterns
GROUP BY pattern
HAVING 100 * count(*) >= (SELECT count(*) FROM patterns)
