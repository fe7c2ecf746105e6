SELECT file_key, entity,
       first_value(file_key) OVER same_text AS first_key,
       (epoch_us(files.landed_at) - epoch_us(first_value(files.landed_at) OVER same_text)) / 3600e6 AS hours_later,
       strlen(content)::INTEGER AS content_bytes
FROM bronze_files files JOIN csv_text USING (file_key)
WHERE content <> ''
WINDOW same_text AS (PARTITION BY entity, content ORDER BY files.landed_at, file_key)
QUALIFY file_key <> first_key
