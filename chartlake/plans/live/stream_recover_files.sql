SELECT entity, coalesce(list(name ORDER BY name) FILTER (silver_cell IS NOT NULL), []) AS names,
       coalesce(list(silver_cell ORDER BY name) FILTER (silver_cell IS NOT NULL), []) AS cells
FROM file_cells WHERE quarantined AND entity <> 'other' GROUP BY entity, file_key, record
