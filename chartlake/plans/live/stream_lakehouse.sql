WITH taken AS (
    SELECT * FROM file_silver WHERE file_key IN (SELECT unnest(records).object_key FROM arrival_events)
)
SELECT p.patient AS patient_id, first AS first_name, last AS last_name, gender,
       coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_vital_value,
       coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters,
       (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS health_category
FROM taken p LEFT JOIN (
    SELECT patient, avg(number) FILTER (entity = 'observations') AS mean,
           count(*) FILTER (entity = 'observations') AS observed, count(*) FILTER (entity = 'encounters') AS visited
    FROM taken GROUP BY ALL
) USING (patient)
WHERE entity = 'patients'
