WITH quarters AS (
    SELECT patient, began, (SELECT min(label) FROM tiers WHERE mean BETWEEN low AND high) AS tier
    FROM (
        SELECT patient, date_trunc('quarter', time) AS began, round(avg(reading)::DECIMAL(38, 9), 2)::DOUBLE AS mean
        FROM observation_rows WHERE reading IS NOT NULL GROUP BY ALL
    )
)
SELECT year(b.began) || '-Q' || quarter(b.began) AS quarter, a.tier AS from_tier, b.tier AS to_tier,
       count(*) AS total_patients, count(*) / sum(count(*)) OVER (PARTITION BY b.began, a.tier) AS share
FROM quarters a JOIN quarters b ON a.patient = b.patient AND a.began + INTERVAL 3 MONTH = b.began
GROUP BY b.began, a.tier, b.tier
