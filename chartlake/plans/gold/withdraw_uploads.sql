SELECT coalesce(p.patient, 'Unknown') AS patient_id, coalesce(first, 'Unknown') AS first_name,
       coalesce(last, 'Unknown') AS last_name, coalesce(gender, 'Unknown') AS gender,
       coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_vital_value,
       coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters,
       (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS health_category, previous_category
FROM patient_rows p
JOIN (SELECT DISTINCT patient_id AS key, health_category AS previous_category FROM gold) earlier
  ON earlier.key = coalesce(p.patient, 'Unknown')
LEFT JOIN (
    SELECT patient, avg(silver_number) AS mean, count(*) AS observed
    FROM observation_rows WHERE NOT contains(source_file, 'CLEAN_BATCH_') GROUP BY ALL
) o ON o.patient = earlier.key
LEFT JOIN (
    SELECT coalesce(patient, 'Unknown') AS key, count(*) AS visited
    FROM encounter_rows WHERE NOT contains(source_file, 'CLEAN_BATCH_') GROUP BY ALL
) e ON e.key = earlier.key
WHERE NOT contains(p.source_file, 'CLEAN_BATCH_')
