SELECT file_key AS source_file,
       max(cell) FILTER (name = 'id') AS id,
       max(time) FILTER (name = 'started_at') AS started_at,
       max(time) FILTER (name = 'stopped_at') AS stopped_at,
       max(cell) FILTER (name = 'patient') AS patient,
       max(cell) FILTER (name = 'code') AS code,
       max(cell) FILTER (name = 'description') AS description,
       max(cell) FILTER (name = 'facility') AS facility,
       max(number) FILTER (name = 'cost') AS cost,
       count(cell) FILTER (name IN ('started_at', 'stopped_at') AND time IS NULL OR name = 'cost' AND number IS NULL)::INTEGER AS bad_cells
FROM file_cells WHERE entity = 'encounters' GROUP BY file_key, record
