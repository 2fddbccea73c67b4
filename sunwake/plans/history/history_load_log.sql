SELECT row_number() OVER (ORDER BY monday) AS load_no, 'week-' || monday AS label, count(*) AS total,
    count(timestamp) AS loaded, count(*) - count(timestamp) AS failed
FROM (SELECT timestamp, date_trunc('week', received_at)::DATE AS monday FROM sensor_records)
GROUP BY monday
