WITH monitored AS (
    SELECT CASE WHEN NOT list_contains(spellings, patient) THEN patient END AS patient,
           value IS NULL OR len(list_filter([id, observed_at, patient, code, units],
               lambda cell: cell IS NULL OR list_contains(spellings, cell))) > 0 AS recovered,
           CASE WHEN recovered AND coalesce(value, -999) = -999 THEN 0 ELSE value END AS number
    FROM payload_rows, missing WHERE is_object
), figures AS (
    SELECT patient AS patient_id, avg(number) AS mean, count(*) AS observed, count(recovered) AS payloads,
           count(*) FILTER (recovered) AS repaired
    FROM (SELECT * FROM monitored UNION ALL SELECT patient, NULL, silver_number FROM observation_rows)
    GROUP BY ALL
), wider AS (
    SELECT patient_id, first_name, last_name, gender, coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_vital_value,
           coalesce(observed, 0) AS total_observations, total_encounters,
           coalesce(payloads, 0) AS payload_observations, coalesce(repaired, 0) AS recovered_payloads
    FROM gold LEFT JOIN figures USING (patient_id)
)
SELECT *, (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS health_category FROM wider
