SELECT id, observed_at, patient, encounter, code, value, units, count(*) AS copies, min(landed_at) AS first_landed_at
FROM observation_rows GROUP BY ALL
