SELECT file_key, status, clean_rows + quarantined_rows AS total_rows, clean_rows, quarantined_rows,
       CASE WHEN clean_rows > 0 THEN 'CLEAN_' || base_name END AS silver_name,
       CASE WHEN quarantined_rows > 0 THEN 'DIRTY_' || base_name END AS quarantine_name
FROM routed_files
