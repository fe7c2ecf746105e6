SELECT coalesce(patient, 'Unknown') AS patient,
       coalesce(birthdate, 'Unknown') AS birthdate,
       coalesce(first, 'Unknown') AS first,
       coalesce(last, 'Unknown') AS last,
       coalesce(gender, 'Unknown') AS gender,
       coalesce(record_no, 'Unknown') AS record_no,
       coalesce(member_no, 'Unknown') AS member_no,
       coalesce(city, 'Unknown') AS city,
       CASE WHEN quarantined THEN 'recovered' ELSE 'original_clean' END AS branch
FROM patient_rows
