SELECT health_category, gender, count(*) AS total_patients, sum(g.total_encounters)::BIGINT AS total_encounters,
       sum(total_observations)::BIGINT AS total_observations, avg(g.total_encounters) AS encounters_per_patient
FROM gold g GROUP BY ALL
