SELECT default_tier, strict_tier, count(*) AS total_patients
FROM (SELECT DISTINCT patient_id, health_category AS default_tier FROM gold)
JOIN (
    SELECT patient_id, coalesce((SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high), 'No data') AS strict_tier
    FROM strict_gold
) USING (patient_id)
GROUP BY ALL
