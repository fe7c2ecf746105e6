SELECT entity, source_file, id, patient,
       list_filter(
           [CASE WHEN patient IS NULL THEN 'missing_key' END, CASE WHEN quarantined THEN 'missing_cell' END, own_rule],
           lambda rule: rule IS NOT NULL
       ) AS violations
FROM entity_rows WHERE quarantined OR own_rule IS NOT NULL
