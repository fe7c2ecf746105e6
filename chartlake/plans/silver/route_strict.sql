SELECT entity,
       CASE WHEN patient IS NULL THEN 'missing_key' WHEN quarantined THEN 'missing_cell' ELSE coalesce(own_rule, 'clean') END AS outcome,
       CASE WHEN quarantined OR own_rule IS NOT NULL THEN 'quarantine' ELSE 'silver' END AS destination,
       count(*) AS row_count, count(DISTINCT source_file) AS batches
FROM entity_rows GROUP BY ALL
