WITH crawls(crawl, until) AS (
    VALUES (1, '2023-01-08'::TIMESTAMP), (2, '2023-07-01'), (3, '2024-07-01'), (4, 'infinity')
), seen AS (
    SELECT crawl, file_key, date_trunc('month', landed_at) AS month FROM sound_files JOIN crawls ON landed_at < until
    WHERE entity <> 'other'
), tables AS (
    SELECT crawl, entity, count(DISTINCT month) FILTER (clean_rows + quarantined_rows > 0) AS table_partitions,
           sum(clean_rows + quarantined_rows)::BIGINT AS table_rows
    FROM seen JOIN routed_files USING (file_key) GROUP BY ALL
), typed AS (
    SELECT crawl, c.entity, c.name, count(cell) AS filled_rows,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN count(cell) = count(*) FILTER (is_integer) THEN 'bigint'
                WHEN count(cell) = count(number) THEN 'double'
                WHEN count(cell) = count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS data_type
    FROM seen JOIN file_columns c USING (file_key) LEFT JOIN file_cells USING (file_key, position)
    GROUP BY crawl, c.entity, c.name
)
SELECT crawl, entity AS table_name, name AS column_name, data_type,
       lag(data_type) OVER (PARTITION BY entity, name ORDER BY crawl) AS previous_type,
       table_partitions, table_rows, filled_rows
FROM typed JOIN tables USING (crawl, entity)
