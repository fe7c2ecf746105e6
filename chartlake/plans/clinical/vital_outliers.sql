SELECT id, patient, code, units, reading AS value, CASE WHEN reading < q1 THEN 'low' ELSE 'high' END AS side, q1, q3
FROM observation_rows JOIN (
    SELECT code, units, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3 FROM observation_rows GROUP BY ALL
) USING (code, units)
WHERE reading NOT BETWEEN q1 - 3 * (q3 - q1) - 1e-9 AND q3 + 3 * (q3 - q1) + 1e-9
