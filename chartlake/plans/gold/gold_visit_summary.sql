WITH visits AS (
    SELECT * FROM encounter_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, stopped_at DESC, started_at DESC, patient DESC, code DESC, facility DESC
    ) = 1
), measured AS (
    SELECT encounter AS id, count(*) AS observed, avg(reading) AS mean FROM current_observations GROUP BY ALL
)
SELECT id AS encounter_id, visits.patient, code, facility, started AS started_at, stopped AS stopped_at, gender, city,
       coalesce(observed, 0) AS total_observations, round(mean::DECIMAL(38, 9), 2)::DOUBLE AS avg_vital_value
FROM visits LEFT JOIN measured USING (id)
LEFT JOIN patient_versions v ON v.patient = visits.patient AND started IS NOT NULL
    AND (version = 1 OR valid_from <= started) AND (valid_to IS NULL OR started < valid_to)
