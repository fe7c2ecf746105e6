SELECT source_file, outcome, count(*) AS row_count
FROM (
    SELECT source_file,
           CASE WHEN encounter IS NULL THEN 'no_encounter_id'
                WHEN NOT EXISTS (FROM encounter_rows e WHERE e.id = o.encounter) THEN 'unknown_encounter'
                WHEN NOT EXISTS (FROM encounter_rows e WHERE e.id = o.encounter AND e.patient = o.patient) THEN 'patient_mismatch'
                WHEN EXISTS (
                    FROM encounter_rows e WHERE e.id = o.encounter AND e.patient = o.patient AND o.time BETWEEN started AND stopped
                ) THEN 'ok'
                ELSE 'outside_visit' END AS outcome
    FROM observation_rows o
)
GROUP BY ALL
