SELECT entity, column_name, count(source_file) AS total_rows, count(source_file) - count(cell) AS missing_cells,
       count(DISTINCT cell) AS distinct_values, min(cell) AS min_value, max(cell) AS max_value,
       max(length(cell))::INTEGER AS max_length
FROM (
    SELECT table_name AS entity, column_name FROM information_schema.columns
    WHERE table_name IN ('patients', 'observations', 'encounters') AND column_name NOT IN ('source_file', 'landed_at')
)
LEFT JOIN (SELECT entity, source_file, unnest(names) AS column_name, unnest(cells) AS cell FROM entity_rows) USING (entity, column_name)
GROUP BY ALL
