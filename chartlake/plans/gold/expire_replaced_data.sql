WITH loads(load, since, until) AS (
    VALUES (1, '-infinity'::TIMESTAMP, '2023-07-01'::TIMESTAMP), (2, '2023-07-01', '2024-01-01'),
           (3, '2024-01-01', '2024-07-01'), (4, '2024-07-01', 'infinity')
), keys AS (
    SELECT load, CASE WHEN entity = 'observations' THEN patient ELSE coalesce(patient, 'Unknown') END AS patient,
           count(*) FILTER (entity = 'patients') AS listed, count(*) FILTER (entity = 'observations') AS observed,
           count(*) FILTER (entity = 'encounters') AS visited
    FROM entity_rows JOIN loads ON landed_at < until GROUP BY ALL
)
SELECT load, (SELECT count(*) FROM entity_rows WHERE landed_at >= since AND landed_at < until) AS silver_rows,
       0::BIGINT AS quarantine_rows, load > 2 AS gold_kept,
       CASE WHEN load > 2 THEN coalesce(sum(listed), 0)::BIGINT END AS gold_rows,
       CASE WHEN load > 2 THEN coalesce(sum(listed * observed), 0)::BIGINT END AS total_observations,
       CASE WHEN load > 2 THEN coalesce(sum(listed * visited), 0)::BIGINT END AS total_encounters
FROM loads LEFT JOIN keys USING (load) GROUP BY load, since, until
