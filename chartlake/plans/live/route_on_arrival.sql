SELECT file_key, status, clean_rows, quarantined_rows
FROM routed_files WHERE file_key IN (SELECT unnest(records).object_key FROM arrival_events)
