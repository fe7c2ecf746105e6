SELECT id, encounter, patient, source_file,
       CASE WHEN keys = 1 THEN 'recovered' WHEN keys > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome,
       CASE WHEN keys = 1 THEN candidate END AS recovered_patient
FROM observation_rows ANTI JOIN listed USING (patient)
LEFT JOIN (
    SELECT id AS encounter, count(DISTINCT patient) AS keys, min(patient) AS candidate
    FROM encounter_rows SEMI JOIN listed USING (patient) GROUP BY id
) USING (encounter)
