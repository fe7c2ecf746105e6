SELECT DISTINCT id, started_at, stopped_at, patient, code, description, facility FROM encounter_rows
