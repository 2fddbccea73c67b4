SELECT if(grouping(device) = 1, 'all', 'device') AS scope, coalesce(device, '') AS device_id,
    count(DISTINCT file_id) AS files, count(good) AS total,
    count(*) FILTER (good) AS loaded, count(*) FILTER (NOT good) AS failed
FROM (SELECT file_id, coalesce(device_id, 'latest') AS device FROM log_files)
LEFT JOIN (${history_log_records}) USING (file_id)
GROUP BY ROLLUP (device)
