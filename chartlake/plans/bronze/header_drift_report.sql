SELECT file_key, entity, previous_key,
       list_sort(list_filter(names, lambda name: NOT list_contains(old_names, name))) AS added,
       list_sort(list_filter(old_names, lambda name: NOT list_contains(names, name))) AS dropped,
       list_filter(names, lambda name: list_contains(old_names, name))
           <> list_filter(old_names, lambda name: list_contains(names, name)) AS reordered,
       len(list_filter(header, lambda name: list_contains(old_names, lower(name)) AND NOT list_contains(old_header, name))) > 0 AS recased
FROM (
    SELECT *, lag(file_key) OVER files AS previous_key, lag(header) OVER files AS old_header, lag(names) OVER files AS old_names
    FROM sound_files WHERE entity <> 'other'
    WINDOW files AS (PARTITION BY entity ORDER BY landed_at, file_key)
)
WHERE header <> old_header
