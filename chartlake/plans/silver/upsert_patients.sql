SELECT patient,
       first(birthdate ORDER BY landed_at DESC, birthdate DESC) FILTER (birthdate IS NOT NULL) AS birthdate,
       first(first ORDER BY landed_at DESC, first DESC) FILTER (first IS NOT NULL) AS first,
       first(last ORDER BY landed_at DESC, last DESC) FILTER (last IS NOT NULL) AS last,
       first(gender ORDER BY landed_at DESC, gender DESC) FILTER (gender IS NOT NULL) AS gender,
       first(record_no ORDER BY landed_at DESC, record_no DESC) FILTER (record_no IS NOT NULL) AS record_no,
       first(member_no ORDER BY landed_at DESC, member_no DESC) FILTER (member_no IS NOT NULL) AS member_no,
       first(city ORDER BY landed_at DESC, city DESC) FILTER (city IS NOT NULL) AS city,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM patient_rows WHERE patient IS NOT NULL GROUP BY patient
