WITH RECURSIVE
numbers AS (
    SELECT DISTINCT patient, unnest(['record', 'member']) AS kind, unnest([record_no, member_no]) AS number
    FROM patient_rows WHERE patient IS NOT NULL
),
usable AS (SELECT * FROM numbers QUALIFY count(*) OVER (PARTITION BY kind, number) <= 10),
links AS (SELECT a.patient AS source, b.patient AS target FROM usable a JOIN usable b USING (kind, number)),
reachable(patient, other) AS (
    SELECT patient, patient FROM listed
    UNION SELECT patient, target FROM reachable JOIN links ON source = other
)
SELECT patient, min(other) AS person_id, count(*) AS key_count FROM reachable GROUP BY patient
