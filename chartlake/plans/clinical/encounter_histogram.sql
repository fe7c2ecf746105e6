SELECT low AS bucket_low, high AS bucket_high, count(*) AS total_patients, sum(n)::BIGINT AS total_encounters,
       sum(count(*)) OVER (ORDER BY low DESC) / sum(count(*)) OVER () AS patient_share_from,
       sum(sum(n)) OVER (ORDER BY low DESC) / nullif(sum(sum(n)) OVER (), 0) AS encounter_share_from
FROM (SELECT total_encounters AS n FROM gold)
JOIN (SELECT (1::BIGINT << bits) // 2 AS low, (1::BIGINT << bits) - 1 AS high FROM range(62) sizes(bits)) ON n BETWEEN low AND high
GROUP BY low, high
