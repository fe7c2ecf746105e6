SELECT facility, midnight::DATE AS day, count(DISTINCT id) AS occupied, count(DISTINCT patient) AS patients
FROM (
    SELECT *, unnest(generate_series(date_trunc('day', started), stopped, INTERVAL 1 DAY)) AS midnight
    FROM encounter_rows
    WHERE code = 'inpatient' AND id || facility IS NOT NULL AND stopped BETWEEN started AND started + INTERVAL 365 DAY
)
WHERE started <= midnight AND midnight < stopped
GROUP BY ALL
