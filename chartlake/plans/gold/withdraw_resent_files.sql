WITH resent AS (
    SELECT file_key FROM bronze_files files JOIN csv_text USING (file_key)
    QUALIFY row_number() OVER (PARTITION BY entity, content ORDER BY files.landed_at, file_key) > 1
),
kept AS (SELECT * FROM file_silver ANTI JOIN resent USING (file_key))
SELECT p.patient AS patient_id, first AS first_name, last AS last_name, gender,
       coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_vital_value,
       coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters,
       (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS health_category, previous_category
FROM kept p
JOIN (SELECT DISTINCT patient_id AS key, health_category AS previous_category FROM file_gold) earlier
  ON earlier.key IS NOT DISTINCT FROM p.patient
LEFT JOIN (
    SELECT patient, avg(number) FILTER (entity = 'observations') AS mean,
           count(*) FILTER (entity = 'observations') AS observed, count(*) FILTER (entity = 'encounters') AS visited
    FROM kept GROUP BY ALL
) USING (patient)
WHERE entity = 'patients'
