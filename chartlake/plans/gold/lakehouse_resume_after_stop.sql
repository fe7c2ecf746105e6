SELECT health_category, count(*) AS gold_rows, count(patient_id) AS total_patients,
       sum(total_observations)::BIGINT AS total_observations, sum(total_encounters)::BIGINT AS total_encounters
FROM file_gold GROUP BY ALL
