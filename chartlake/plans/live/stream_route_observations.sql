SELECT id, observed_at, patient, encounter, code, value, units, source_file,
       CASE WHEN quarantined THEN 'quarantine' ELSE 'silver' END AS destination
FROM observation_rows
