SELECT file_key, nullif(c.entity, 'other') AS entity,
       CASE WHEN c.entity = 'other' THEN 'none' WHEN has_value THEN 'zero_value' ELSE 'fill_unknown' END AS repair,
       count(DISTINCT record) FILTER (c.entity <> 'other') AS recovered_rows,
       count(DISTINCT record) FILTER (c.entity = 'other') AS rows_left,
       count(*) FILTER (c.entity <> 'other' AND silver_cell IS DISTINCT FROM cell) AS cells_changed,
       count(*) FILTER (c.entity <> 'other' AND silver_cell IS NULL) AS nulls_left
FROM file_cells c WHERE quarantined GROUP BY file_key, c.entity, has_value
