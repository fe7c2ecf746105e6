SELECT coalesce(id, 'Unknown') AS id,
       coalesce(started_at, 'Unknown') AS started_at,
       coalesce(stopped_at, 'Unknown') AS stopped_at,
       coalesce(patient, 'Unknown') AS patient,
       coalesce(code, 'Unknown') AS code,
       coalesce(description, 'Unknown') AS description,
       coalesce(facility, 'Unknown') AS facility
FROM encounter_rows WHERE quarantined
