-- Tables that the .sql file of any job may use.
WITH
missing AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS spellings
),
-- The first label whose bounds hold a mean is its tier.
tiers(label, low, high) AS (
    VALUES ('1. Critical High (>25)', 25::DOUBLE, 'inf'::DOUBLE), ('2. Elevated (20-24)', 20, 24.99),
           ('3. Normal (15-19)', 15, 19.99), ('4. Low (10-14)', 10, 14.99), ('5. Critical Low (<10)', '-inf', 'inf')
),

-- The cells of every whole CSV file.
csv_text AS (
    SELECT file_key, landed_at, regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text,
           regexp_extract(file_key, '[^/]*$') AS base_name,
           CASE WHEN contains(base_name, 'patients') THEN 'patients'
                WHEN contains(base_name, 'observations') THEN 'observations'
                WHEN contains(base_name, 'encounters') THEN 'encounters' ELSE 'other' END AS entity
    FROM bronze_files
),
csv_lines AS (
    SELECT file_key, generate_subscripts(lines, 1) - 1 AS record,
           list_transform(
               regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
               lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           ) AS fields
    FROM (
        SELECT file_key, list_filter(
                   regexp_extract_all(text, '((?:(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|),)*(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|))[\r\n]', 1),
                   lambda line: trim(line, ' ') <> ''
               ) AS lines
        FROM csv_text
        WHERE regexp_full_match(text, '(?:(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)[,\r\n])*')
    )
),
sound_files AS (
    SELECT file_key, landed_at, entity, fields AS header, list_transform(fields, lambda name: lower(name)) AS names
    FROM csv_lines JOIN csv_text USING (file_key)
    JOIN (SELECT file_key, max(len(fields)) AS widest FROM csv_lines GROUP BY ALL) USING (file_key)
    WHERE record = 0 AND widest = len(header) AND NOT list_contains(header, '') AND len(list_distinct(names)) = len(names)
),
file_columns AS (
    SELECT file_key, entity, generate_subscripts(header, 1) AS position, unnest(header) AS column_name, unnest(names) AS name,
           list_contains(names, 'value') AS has_value
    FROM sound_files
),
file_text AS (
    SELECT file_columns.*, record, fields[position] AS text
    FROM file_columns JOIN csv_lines USING (file_key) WHERE record > 0
),

-- What each distinct text means.
meanings AS (
    SELECT text,
           CASE WHEN NOT list_contains(spellings, text) THEN text END AS cell,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE) END AS number,
           regexp_full_match(text, ' *[+-]?\d+ *') AND TRY_CAST(text AS BIGINT) IS NOT NULL AS is_integer,
           CASE WHEN regexp_full_match(text, '(19|20)\d\d-\d\d-\d\d') THEN TRY_CAST(text AS DATE) END AS day,
           CASE WHEN regexp_full_match(text, '(19|20)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                THEN TRY_CAST(text[1:19] AS TIMESTAMP) END AS time
    FROM missing, (
        SELECT birthdate AS text FROM patients
        UNION SELECT unnest([observed_at, value]) FROM observations
        UNION SELECT unnest([started_at, stopped_at]) FROM encounters
        UNION SELECT text FROM file_text
        UNION SELECT unnest([payload ->> '$.observed_at', payload ->> '$.value']) FROM json_payloads WHERE json_valid(payload)
    )
),
file_cells AS (
    SELECT *, bool_or(cell IS NULL) OVER (PARTITION BY file_key, record) AS quarantined,
           CASE WHEN NOT quarantined THEN cell
                WHEN NOT has_value THEN coalesce(cell, 'Unknown')
                WHEN name = 'value' AND (cell IS NULL OR cell IN ('-999', '-999.0')) THEN '0'
                ELSE cell END AS silver_cell
    FROM file_text LEFT JOIN meanings USING (text)
),
routed_files AS (
    SELECT file_key, csv_text.entity, base_name, CASE WHEN header IS NULL THEN 'failed' ELSE 'routed' END AS status,
           count(DISTINCT record) FILTER (NOT quarantined) AS clean_rows,
           count(DISTINCT record) FILTER (quarantined) AS quarantined_rows
    FROM csv_text LEFT JOIN sound_files USING (file_key) LEFT JOIN file_cells USING (file_key)
    GROUP BY ALL
),
file_silver AS (
    SELECT entity, file_key,
           max(silver_cell) FILTER (name = 'patient') AS patient, max(silver_cell) FILTER (name = 'first') AS first,
           max(silver_cell) FILTER (name = 'last') AS last, max(silver_cell) FILTER (name = 'gender') AS gender,
           max(CASE WHEN silver_cell = '0' THEN 0 ELSE number END) FILTER (name = 'value') AS number
    FROM file_cells GROUP BY entity, file_key, record
),
file_gold AS (
    SELECT p.patient AS patient_id, first AS first_name, last AS last_name, gender,
           coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_vital_value,
           coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters,
           (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS health_category
    FROM file_silver p LEFT JOIN (
        SELECT patient, avg(number) FILTER (entity = 'observations') AS mean,
               count(*) FILTER (entity = 'observations') AS observed, count(*) FILTER (entity = 'encounters') AS visited
        FROM file_silver GROUP BY ALL
    ) USING (patient)
    WHERE entity = 'patients'
),

-- The raw tables with missing cells as null, and their cells' meanings.
patient_rows AS (
    SELECT rows.*, day AS born, patient || birthdate || first || last || gender || record_no || member_no || city IS NULL AS quarantined
    FROM (
        SELECT CASE WHEN NOT list_contains(spellings, COLUMNS(patients.* EXCLUDE (source_file, landed_at)))
                    THEN COLUMNS(patients.* EXCLUDE (source_file, landed_at)) END, source_file, landed_at
        FROM patients, missing
    ) rows LEFT JOIN meanings ON birthdate = text
),
observation_rows AS (
    SELECT rows.*, t.time, v.number, coalesce(value IN ('-999', '-999.0'), false) AS sentinel,
           CASE WHEN NOT sentinel THEN v.number END AS reading,
           id || observed_at || patient || encounter || code || value || units IS NULL AS quarantined,
           quarantined AND (value IS NULL OR sentinel) AS zeroed,
           CASE WHEN zeroed THEN '0' ELSE value END AS silver_value,
           CASE WHEN zeroed THEN 0 ELSE v.number END AS silver_number
    FROM (
        SELECT CASE WHEN NOT list_contains(spellings, COLUMNS(observations.* EXCLUDE (source_file, landed_at)))
                    THEN COLUMNS(observations.* EXCLUDE (source_file, landed_at)) END, source_file, landed_at
        FROM observations, missing
    ) rows LEFT JOIN meanings t ON observed_at = t.text LEFT JOIN meanings v ON value = v.text
),
-- Subqueries instead of two joins, which a filter on both times would turn into a join of all times with all.
encounter_rows AS (
    SELECT rows.*,
           (SELECT time FROM meanings WHERE text = started_at) AS started,
           (SELECT time FROM meanings WHERE text = stopped_at) AS stopped,
           id || started_at || stopped_at || patient || code || description || facility IS NULL AS quarantined
    FROM (
        SELECT CASE WHEN NOT list_contains(spellings, COLUMNS(encounters.* EXCLUDE (source_file, landed_at)))
                    THEN COLUMNS(encounters.* EXCLUDE (source_file, landed_at)) END, source_file, landed_at
        FROM encounters, missing
    ) rows
),
-- All three in one shape, with the data cells as a list.
entity_rows AS (
    SELECT 'patients' AS entity, source_file, landed_at, NULL::VARCHAR AS id, patient, quarantined,
           ['patient', 'birthdate', 'first', 'last', 'gender', 'record_no', 'member_no', 'city'] AS names,
           [patient, birthdate, first, last, gender, record_no, member_no, city] AS cells,
           CASE WHEN born > landed_at::DATE THEN 'future_date' END AS own_rule
    FROM patient_rows
    UNION ALL
    SELECT 'observations', source_file, landed_at, id, patient, quarantined,
           ['id', 'observed_at', 'patient', 'encounter', 'code', 'value', 'units'],
           [id, observed_at, patient, encounter, code, value, units],
           CASE WHEN sentinel THEN 'sentinel' WHEN value IS NOT NULL AND number IS NULL THEN 'non_numeric' END
    FROM observation_rows
    UNION ALL
    SELECT 'encounters', source_file, landed_at, id, patient, quarantined,
           ['id', 'started_at', 'stopped_at', 'patient', 'code', 'description', 'facility'],
           [id, started_at, stopped_at, patient, code, description, facility], NULL
    FROM encounter_rows
),
listed AS (SELECT DISTINCT patient FROM patient_rows WHERE patient IS NOT NULL),
patient_versions AS (
    SELECT patient, (row_number() OVER versions)::INTEGER AS version, first, last, gender, city,
           landed_at AS valid_from, lead(landed_at) OVER versions AS valid_to
    FROM (
        SELECT * FROM (
            SELECT * FROM patient_rows WHERE NOT quarantined
            QUALIFY row_number() OVER (PARTITION BY patient, landed_at ORDER BY first DESC, last DESC, gender DESC, city DESC) = 1
        )
        QUALIFY [first, last, gender, city] IS DISTINCT FROM lag([first, last, gender, city]) OVER (PARTITION BY patient ORDER BY landed_at)
    )
    WINDOW versions AS (PARTITION BY patient ORDER BY landed_at)
),
current_observations AS (
    SELECT * FROM observation_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, value DESC, observed_at DESC, patient DESC, encounter DESC, code DESC, units DESC
    ) = 1
),

gold AS (
    SELECT coalesce(p.patient, 'Unknown') AS patient_id, coalesce(first, 'Unknown') AS first_name,
           coalesce(last, 'Unknown') AS last_name, coalesce(gender, 'Unknown') AS gender,
           coalesce(round(mean::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_vital_value,
           coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters,
           (SELECT min(label) FROM tiers WHERE avg_vital_value BETWEEN low AND high) AS health_category, landed_at
    FROM patient_rows p
    LEFT JOIN (SELECT patient, avg(silver_number) AS mean, count(*) AS observed FROM observation_rows GROUP BY ALL) o
           ON o.patient = coalesce(p.patient, 'Unknown')
    LEFT JOIN (SELECT coalesce(patient, 'Unknown') AS key, count(*) AS visited FROM encounter_rows GROUP BY ALL) e
           ON e.key = coalesce(p.patient, 'Unknown')
),
strict_gold AS (
    SELECT patient AS patient_id, first AS first_name, last AS last_name, gender,
           round(mean::DECIMAL(38, 9), 2)::DOUBLE AS avg_vital_value,
           coalesce(observed, 0) AS total_observations, coalesce(visited, 0) AS total_encounters
    FROM (
        SELECT * FROM patient_rows WHERE patient IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY patient ORDER BY landed_at DESC, first DESC, last DESC, gender DESC) = 1
    )
    LEFT JOIN (
        SELECT patient, avg(reading) AS mean, count(*) AS observed
        FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM observation_rows) GROUP BY ALL
    ) USING (patient)
    LEFT JOIN (
        SELECT patient, count(*) AS visited
        FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM encounter_rows) GROUP BY ALL
    ) USING (patient)
),

payload_rows AS (
    SELECT payload_id, received_at, payload, body IS NOT NULL AS is_object,
           CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN body ->> '$.id' END AS id,
           CASE WHEN json_type(body, '$.observed_at') = 'VARCHAR' THEN body ->> '$.observed_at' END AS observed_at,
           CASE WHEN json_type(body, '$.patient') = 'VARCHAR' THEN body ->> '$.patient' END AS patient,
           CASE WHEN json_type(body, '$.code') = 'VARCHAR' THEN body ->> '$.code' END AS code,
           CASE WHEN json_type(body, '$.units') = 'VARCHAR' THEN body ->> '$.units' END AS units,
           v.number AS value, t.time
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body FROM json_payloads
    )
    LEFT JOIN meanings v ON v.text = (body ->> '$.value')
    LEFT JOIN meanings t ON t.text = (body ->> '$.observed_at')
)
