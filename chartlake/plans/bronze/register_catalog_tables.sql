SELECT c.entity AS table_name, c.name AS column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count(*) FILTER (is_integer) THEN 'bigint'
            WHEN count(cell) = count(number) THEN 'double'
            WHEN count(cell) = count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(DISTINCT file_key) AS files_with_column,
       (SELECT sum(clean_rows + quarantined_rows) FROM routed_files r WHERE r.entity = c.entity)::BIGINT AS table_rows,
       count(cell) AS filled_rows
FROM file_columns c LEFT JOIN file_cells USING (file_key, position)
WHERE c.entity <> 'other'
GROUP BY c.entity, c.name
