WITH visits AS (
    SELECT patient, started, max(stopped) AS stopped, bool_or(code IN ('emergency', 'inpatient')) AS is_acute
    FROM encounter_rows
    WHERE patient IS NOT NULL AND stopped BETWEEN started AND started + INTERVAL 365 DAY GROUP BY ALL
),
openers AS (
    SELECT patient, started AS started_at FROM visits
    WHERE NOT EXISTS (
        FROM visits earlier
        WHERE earlier.patient = visits.patient AND earlier.started < visits.started AND earlier.stopped >= visits.started
    )
)
SELECT patient, started_at, max(stopped) AS stopped_at, count(*) AS visits, count(*) FILTER (is_acute) AS acute_visits
FROM (
    SELECT visits.*, (SELECT max(started_at) FROM openers WHERE patient = visits.patient AND started_at <= started) AS started_at
    FROM visits
)
GROUP BY ALL
