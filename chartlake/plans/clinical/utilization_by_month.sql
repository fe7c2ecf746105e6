SELECT month, site AS facility, count(DISTINCT id) AS visits,
       count(DISTINCT id) FILTER (code IN ('emergency', 'inpatient')) AS acute_visits, count(DISTINCT patient) AS patients
FROM (
    SELECT *, strftime(started, '%Y-%m') AS month, unnest([coalesce(facility, 'Unknown'), NULL]) AS site
    FROM encounter_rows WHERE id IS NOT NULL AND started IS NOT NULL
)
GROUP BY month, site
