SELECT facility, (row_number() OVER (PARTITION BY facility ORDER BY visits DESC, patient))::INTEGER AS rank, patient, visits,
       visits / sum(visits) OVER (PARTITION BY facility) AS visit_share, health_category
FROM (SELECT facility, patient, count(DISTINCT id) AS visits FROM encounter_rows WHERE id || patient || facility IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT patient_id AS patient, health_category FROM gold) USING (patient)
QUALIFY rank <= 10
