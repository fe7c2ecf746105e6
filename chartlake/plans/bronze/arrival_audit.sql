SELECT coalesce(file_key, key) AS object_key, count(DISTINCT event_id) AS notices,
       CASE WHEN file_key IS NULL THEN 'no_such_file' WHEN notices = 0 THEN 'never_announced'
            WHEN notices = 1 THEN 'announced_once' ELSE 'announced_again' END AS status,
       (epoch_us(min(event_time)) - epoch_us(landed_at)) / 1e6 AS delay_seconds
FROM bronze_files
FULL JOIN (SELECT event_id, event_time, unnest(records).object_key AS key FROM arrival_events) ON key = file_key
WHERE coalesce(file_key, key) IS NOT NULL
GROUP BY file_key, key, landed_at
