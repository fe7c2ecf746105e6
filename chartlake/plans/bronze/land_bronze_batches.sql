SELECT entity, '1736121600_' || entity || '.csv' AS batch_name, count(*) AS total_rows,
       sum(len(list_filter(cells, lambda cell: coalesce(cell, '') = '')))::BIGINT AS empty_cells,
       sum(list_sum(list_transform(cells, lambda cell: length(coalesce(cell, '')))))::BIGINT AS total_chars
FROM (
    SELECT 'patients' AS entity, [patient, birthdate, first, last, gender, record_no, member_no, city] AS cells FROM patients
    UNION ALL SELECT 'observations', [id, observed_at, patient, encounter, code, value, units] FROM observations
    UNION ALL SELECT 'encounters', [id, started_at, stopped_at, patient, code, description, facility] FROM encounters
)
GROUP BY entity
