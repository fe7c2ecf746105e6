SELECT id, observed_at, patient, encounter, code, silver_value AS value, units,
       CASE WHEN quarantined THEN 'recovered' ELSE 'original_clean' END AS branch
FROM observation_rows
