SELECT entity, id, patient, source_file, CASE WHEN patient IS NULL THEN 'missing_key' ELSE 'unlisted_patient' END AS reason
FROM entity_rows ANTI JOIN listed USING (patient)
WHERE entity <> 'patients'
