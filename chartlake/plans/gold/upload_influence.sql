WITH given AS (
    SELECT patient, source_file, count(*) AS n,
           sum(sum(silver_number)) OVER own / nullif(sum(count(silver_number)) OVER own, 0) AS mean,
           sum(sum(silver_number)) OVER others / nullif(sum(count(silver_number)) OVER others, 0) AS mean_without
    FROM observation_rows GROUP BY patient, source_file
    WINDOW own AS (PARTITION BY patient),
           others AS (PARTITION BY patient ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), judged AS (
    SELECT source_file, n, (SELECT count(*) FROM gold WHERE patient_id = patient) AS gold_rows,
           (SELECT min(label) FROM tiers WHERE coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) BETWEEN low AND high) AS tier,
           (SELECT min(label) FROM tiers
            WHERE coalesce(round(mean_without::DECIMAL(38, 9), 2)::DOUBLE, 0) BETWEEN low AND high) AS tier_without
    FROM given
)
SELECT source_file, sum(n)::BIGINT AS observations, sum(gold_rows)::BIGINT AS gold_rows_fed,
       coalesce(sum(gold_rows) FILTER (tier_without < tier), 0)::BIGINT AS would_rise,
       coalesce(sum(gold_rows) FILTER (tier_without > tier), 0)::BIGINT AS would_fall
FROM judged GROUP BY source_file
