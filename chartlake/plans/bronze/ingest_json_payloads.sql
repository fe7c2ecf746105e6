SELECT payload_id, CASE WHEN is_object THEN 'landed' ELSE 'rejected' END AS status,
       id, observed_at, patient, code, value, units, CASE WHEN NOT is_object THEN payload END AS raw
FROM payload_rows
