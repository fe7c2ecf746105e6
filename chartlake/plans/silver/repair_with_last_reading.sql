SELECT id, failed.patient, failed.code, observed_at, earlier.reading AS filled_value, earlier.time AS filled_from
FROM (SELECT * FROM observation_rows WHERE value IS NULL OR sentinel) failed
ASOF LEFT JOIN (
    SELECT patient, code, time, max(reading) AS reading FROM observation_rows WHERE reading IS NOT NULL GROUP BY ALL
) earlier ON failed.patient = earlier.patient AND failed.code = earlier.code AND failed.time > earlier.time
