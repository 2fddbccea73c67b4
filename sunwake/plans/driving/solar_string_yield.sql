WITH strings AS (
    SELECT device_id, seq, ${day_ms} AS day_ms, unnest([1, 2, 3]) AS string_no, unnest([
        string1_v_in::DOUBLE * string1_i_in, string2_v_in::DOUBLE * string2_i_in, string3_v_in::DOUBLE * string3_i_in
    ]) AS watts
    FROM (${keyed_records})
    WHERE timestamp IS NOT NULL AND isfinite(COLUMNS('^string._._in'))
)
SELECT device_id, day_ms, string_no, count(*) AS records, avg(watts) AS mean_watts, max(watts) AS peak_watts,
    avg(watts) / nullif(sum(avg(watts)) OVER (PARTITION BY device_id, day_ms), 0) AS power_share
FROM strings
GROUP BY device_id, day_ms, string_no
