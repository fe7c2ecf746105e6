SELECT entity, source_file, count(*) AS total_rows, count(*) FILTER (NOT quarantined) AS clean_rows,
       count(*) FILTER (quarantined) AS quarantined_rows, quarantined_rows / total_rows AS quarantine_rate
FROM entity_rows GROUP BY entity, source_file
