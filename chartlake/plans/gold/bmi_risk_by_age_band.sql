SELECT age_band, health_category, count(*) AS total_patients, count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS band_share
FROM (
    SELECT CASE WHEN born <= '1960-01-01' THEN '65+' WHEN born <= '1985-01-01' THEN '40-64'
                WHEN born <= '2007-01-01' THEN '18-39' WHEN born IS NOT NULL THEN '0-17' ELSE 'Unknown' END AS age_band,
           coalesce((SELECT min(label) FROM tiers WHERE bmi BETWEEN low AND high), 'No data') AS health_category
    FROM (SELECT patient, max(born) FILTER (born <= '2025-01-01') AS born FROM patient_rows WHERE patient IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT patient, round(avg(reading)::DECIMAL(38, 9), 2)::DOUBLE AS bmi FROM observation_rows WHERE code = 'bmi' GROUP BY ALL
    ) USING (patient)
)
GROUP BY age_band, health_category
