SELECT entity, CASE WHEN quarantined THEN 'recovered' ELSE 'original_clean' END AS branch, count(*) AS rows_before,
       count(*) FILTER (NOT contains(source_file, 'CLEAN_BATCH_')) AS rows_after
FROM entity_rows GROUP BY entity, quarantined
