SELECT entity, source_file, count(*) AS total_rows,
       count(DISTINCT cells) FILTER (source_file = first_upload) AS new_rows,
       count(DISTINCT cells) FILTER (source_file <> first_upload) AS resent_rows,
       count(*) - count(DISTINCT cells) AS repeated_rows
FROM (
    SELECT *, first_value(source_file) OVER (PARTITION BY entity, cells ORDER BY landed_at, source_file) AS first_upload
    FROM entity_rows
)
GROUP BY entity, source_file
