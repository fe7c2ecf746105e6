SELECT time::DATE AS day, code, count(*) FILTER (timely) AS on_time, count(*) FILTER (NOT timely) AS late,
       avg(value) FILTER (timely) AS mean_value, min(value) FILTER (timely) AS min_value, max(value) FILTER (timely) AS max_value
FROM (SELECT *, received_at <= time + INTERVAL 24 HOUR AS timely FROM payload_rows), missing
WHERE NOT list_contains(spellings, code) AND time IS NOT NULL AND value <> -999
GROUP BY ALL
