SELECT coalesce(strftime(time, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
       count(*) FILTER (quarantined) AS recovered_rows, count(DISTINCT patient) AS patients,
       count(*) FILTER (silver_value = '0') AS zero_values
FROM observation_rows GROUP BY ALL
