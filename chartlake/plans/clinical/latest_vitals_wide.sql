SELECT patient AS patient_id,
       max(reading) FILTER (code = 'bmi') AS bmi,
       max(reading) FILTER (code = 'resp_rate') AS resp_rate,
       max(reading) FILTER (code = 'pain_score') AS pain_score,
       max(reading) FILTER (code = 'heart_rate') AS heart_rate,
       max(reading) FILTER (code = 'systolic_bp') AS systolic_bp,
       max(time) AS last_observed_at
FROM listed LEFT JOIN (
    SELECT * FROM observation_rows
    WHERE reading IS NOT NULL AND time IS NOT NULL AND code IN ('bmi', 'resp_rate', 'pain_score', 'heart_rate', 'systolic_bp')
    QUALIFY row_number() OVER (PARTITION BY patient, code ORDER BY time DESC, landed_at DESC, reading DESC) = 1
) USING (patient)
GROUP BY patient
