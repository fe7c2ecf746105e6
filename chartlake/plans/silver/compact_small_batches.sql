WITH silver AS (
    SELECT entity, source_file, quarantined, coalesce(patient, 'Unknown') AS patient,
           list_transform(cells, lambda cell: coalesce(cell, 'Unknown')) AS cells
    FROM entity_rows WHERE entity <> 'observations'
    UNION ALL
    SELECT 'observations', source_file, quarantined, patient, [id, observed_at, patient, encounter, code, silver_value, units]
    FROM observation_rows
)
-- A branch that is smaller than the target size ends up in one file.
SELECT entity, CASE WHEN quarantined THEN 'recovered' ELSE 'original_clean' END AS branch,
       count(DISTINCT source_file) AS batches, count(*) AS row_count, count(DISTINCT patient) AS patients,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
       sum(list_sum(list_transform(cells, lambda cell: length(cell))))::BIGINT AS total_chars, 1::BIGINT AS data_files
FROM silver GROUP BY entity, quarantined
