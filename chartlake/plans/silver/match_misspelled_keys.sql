WITH unlisted AS (
    SELECT patient, lower(trim(patient, ' ')) AS spelling,
           count(*) FILTER (entity = 'observations') AS total_observations,
           count(*) FILTER (entity = 'encounters') AS total_encounters
    FROM entity_rows ANTI JOIN listed USING (patient) WHERE patient IS NOT NULL GROUP BY ALL
),
candidates AS (
    SELECT unlisted.patient, listed.patient AS key, lower(trim(listed.patient, ' ')) = spelling AS is_whole
    FROM unlisted, listed
    WHERE is_whole OR length(spelling) >= 8 AND starts_with(lower(trim(listed.patient, ' ')), spelling)
    QUALIFY is_whole = bool_or(is_whole) OVER (PARTITION BY unlisted.patient)
)
SELECT patient, total_observations, total_encounters,
       CASE WHEN count(key) = 0 THEN 'unmatched' WHEN count(key) > 1 THEN 'ambiguous'
            WHEN bool_and(is_whole) THEN 'respelled' ELSE 'completed' END AS outcome,
       CASE WHEN count(key) = 1 THEN min(key) END AS listed_patient
FROM unlisted LEFT JOIN candidates USING (patient)
GROUP BY patient, total_observations, total_encounters
