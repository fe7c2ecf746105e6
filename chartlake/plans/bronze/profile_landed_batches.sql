SELECT entity, name AS column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(coalesce(is_integer, false)) FILTER (text IS NOT NULL) THEN 'bigint'
            WHEN count(number) = count(text) THEN 'double'
            WHEN bool_and(regexp_full_match(text, '(?i)true|false')) THEN 'boolean' ELSE 'string' END AS data_type,
       count(text) AS filled_cells, count(*) AS total_rows
FROM (SELECT entity, unnest(names) AS name, unnest(cells) AS text FROM entity_rows) LEFT JOIN meanings USING (text)
GROUP BY entity, name
