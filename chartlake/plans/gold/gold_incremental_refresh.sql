SELECT * EXCLUDE (health_category, landed_at),
       CASE WHEN landed_at >= '2024-07-01' THEN 'inserted'
            WHEN patient_id IN (
                SELECT patient FROM observation_rows WHERE landed_at >= '2024-07-01'
                UNION SELECT coalesce(patient, 'Unknown') FROM encounter_rows WHERE landed_at >= '2024-07-01'
            ) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM gold
