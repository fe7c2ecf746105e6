SELECT id, time AS observed_at, patient, encounter, code, number AS value, units,
       (o.observed_at IS NOT NULL AND time IS NULL)::INTEGER + (o.value IS NOT NULL AND number IS NULL)::INTEGER AS bad_cells
FROM observation_rows o
