WITH RECURSIVE
numbers AS (
    SELECT DISTINCT patient, unnest(['record', 'member']) AS kind, unnest([record_no, member_no]) AS number
    FROM patient_rows WHERE patient IS NOT NULL
),
usable AS (SELECT * FROM numbers QUALIFY count(*) OVER (PARTITION BY kind, number) <= 10),
links AS (SELECT a.patient AS source, b.patient AS target FROM usable a JOIN usable b USING (kind, number)),
reachable(patient, other) AS (
    SELECT patient, patient FROM listed
    UNION SELECT patient, target FROM reachable JOIN links ON source = other
),
people AS (SELECT patient, min(other) AS person_id FROM reachable GROUP BY patient)
SELECT person_id, key_count, round(mean::DECIMAL(38, 9), 2)::DOUBLE AS avg_vital_value,
       coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters,
       coalesce((SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high), 'No data') AS health_category
FROM (SELECT person_id, count(*) AS key_count FROM people GROUP BY ALL)
LEFT JOIN (
    SELECT person_id, avg(reading) AS mean, count(*) AS observed
    FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM observation_rows) JOIN people USING (patient) GROUP BY ALL
) USING (person_id)
LEFT JOIN (
    SELECT person_id, count(*) AS visited
    FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM encounter_rows) JOIN people USING (patient) GROUP BY ALL
) USING (person_id)
