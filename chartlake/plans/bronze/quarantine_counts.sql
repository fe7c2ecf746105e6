SELECT name AS entity, count(*) FILTER (f.quarantined_rows > 0) AS quarantined_files,
       coalesce(sum(f.quarantined_rows), 0)::BIGINT AS quarantined_rows
FROM (VALUES ('patients'), ('observations'), ('encounters'), ('other'), ('all')) wanted(name)
LEFT JOIN routed_files f ON name IN (f.entity, 'all')
GROUP BY name
