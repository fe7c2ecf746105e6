WITH months AS (SELECT DISTINCT strftime(landed_at, '%Y-%m') AS month FROM entity_rows),
means AS (
    SELECT month, patient AS key, round(avg(silver_number)::DECIMAL(38, 9), 2)::DOUBLE AS mean
    FROM months JOIN observation_rows ON strftime(landed_at, '%Y-%m') <= month GROUP BY ALL
),
snapshots AS (
    SELECT months.month, (SELECT min(label) FROM tiers WHERE coalesce(mean, 0) BETWEEN low AND high) AS health_category
    FROM months JOIN patient_rows ON strftime(landed_at, '%Y-%m') <= months.month
    LEFT JOIN means ON means.month = months.month AND key = coalesce(patient, 'Unknown')
)
SELECT month, health_category, count(*) AS total_patients FROM snapshots GROUP BY ALL
