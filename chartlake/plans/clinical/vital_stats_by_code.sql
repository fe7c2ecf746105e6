SELECT code, units, count(*) AS total_rows, count(*) FILTER (sentinel) AS sentinel_rows, count(reading) AS readings,
       avg(reading) AS mean_value, stddev_samp(reading) AS stddev_value, min(reading) AS min_value,
       quantile_cont(reading, 0.5) AS median_value, quantile_cont(reading, 0.95) AS p95_value, max(reading) AS max_value
FROM observation_rows GROUP BY ALL
