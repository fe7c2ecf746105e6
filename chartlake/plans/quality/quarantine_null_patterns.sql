SELECT entity, pattern, sum(n)::BIGINT AS row_count, sum(n) / sum(sum(n)) OVER (PARTITION BY entity) AS share,
       count(*) AS batches, first(source_file ORDER BY n DESC, source_file) AS worst_batch
FROM (
    SELECT entity, source_file, count(*) AS n,
           array_to_string(list_sort(list_filter(names, lambda name, position: cells[position] IS NULL)), ',') AS pattern
    FROM entity_rows WHERE quarantined GROUP BY ALL
)
GROUP BY entity, pattern
