WITH steps AS (
    SELECT patient, landed_at, (sum(count(*)) OVER so_far)::BIGINT AS readings,
           round((sum(sum(reading)) OVER so_far / sum(count(*)) OVER so_far)::DECIMAL(38, 9), 2)::DOUBLE AS avg_vital_value
    FROM observation_rows WHERE patient IS NOT NULL AND reading IS NOT NULL
    GROUP BY patient, landed_at
    WINDOW so_far AS (PARTITION BY patient ORDER BY landed_at)
)
SELECT patient, landed_at, lag(to_tier) OVER (PARTITION BY patient ORDER BY landed_at) AS from_tier, to_tier, avg_vital_value, readings
FROM (SELECT *, (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS to_tier FROM steps)
QUALIFY from_tier IS DISTINCT FROM to_tier
