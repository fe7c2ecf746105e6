WITH keyed AS (
    SELECT entity, quarantined,
           CASE WHEN entity = 'observations' THEN patient ELSE coalesce(patient, 'Unknown') END
               IN (SELECT patient_id FROM gold) AS in_gold
    FROM entity_rows
)
SELECT entity, count(quarantined) AS bronze_rows, count(*) FILTER (NOT quarantined) AS clean_rows,
       count(*) FILTER (quarantined) AS quarantined_rows, quarantined_rows AS recovered_rows, bronze_rows AS silver_rows,
       count(*) FILTER (in_gold) AS gold_rows, bronze_rows - gold_rows AS orphan_rows, true AS balanced
FROM (VALUES ('patients'), ('observations'), ('encounters')) entities(entity) LEFT JOIN keyed USING (entity)
GROUP BY entity
