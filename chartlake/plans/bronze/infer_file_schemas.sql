SELECT file_key, position::INTEGER AS position, c.column_name, count(record) - count(cell) AS missing_cells,
       CASE WHEN count(cell) = 0 THEN NULL
            WHEN count(cell) = count(*) FILTER (is_integer) THEN 'bigint'
            WHEN count(cell) = count(number) THEN 'double'
            WHEN count(cell) = count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM file_columns c LEFT JOIN file_cells USING (file_key, position)
GROUP BY ALL
