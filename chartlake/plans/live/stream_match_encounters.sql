SELECT o.id, o.encounter, o.patient, o.code, o.value, e.code AS visit_code, e.facility
FROM observation_rows o JOIN encounter_rows e ON o.encounter = e.id
WHERE o.landed_at BETWEEN e.landed_at - INTERVAL 14 DAY AND e.landed_at + INTERVAL 14 DAY
