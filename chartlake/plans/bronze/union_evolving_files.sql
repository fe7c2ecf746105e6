SELECT file_key AS source_file,
       max(cell) FILTER (name = 'patient') AS patient,
       max(cell) FILTER (name = 'birthdate') AS birthdate,
       max(cell) FILTER (name = 'first') AS first,
       max(cell) FILTER (name = 'last') AS last,
       max(cell) FILTER (name = 'gender') AS gender,
       max(cell) FILTER (name = 'record_no') AS record_no,
       max(cell) FILTER (name = 'member_no') AS member_no,
       max(cell) FILTER (name = 'city') AS city,
       max(cell) FILTER (name = 'household_size') AS household_size,
       max(cell) FILTER (name = 'consent') AS consent
FROM file_cells WHERE entity = 'patients' GROUP BY file_key, record
