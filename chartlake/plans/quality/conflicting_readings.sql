SELECT patient, code, units, time AS observed_at, count(*) AS readings, min(reading) AS low_value, max(reading) AS high_value,
       count(id) = count(*) AND count(DISTINCT id) = 1 AS is_correction
FROM observation_rows
WHERE patient || code || units || time || reading IS NOT NULL
GROUP BY patient, code, units, time
HAVING low_value < high_value
