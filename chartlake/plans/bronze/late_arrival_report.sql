SELECT source_file, count(*) AS total_rows, count(*) - count(hours) AS untimed_rows,
       count(*) FILTER (hours < 0) AS early_rows, count(*) FILTER (hours > 336) AS late_rows,
       median(hours) AS median_lag_hours, max(hours) AS max_lag_hours
FROM (SELECT source_file, (epoch_us(landed_at) - epoch_us(time)) / 3.6e9 AS hours FROM observation_rows)
GROUP BY source_file
