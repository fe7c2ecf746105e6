SELECT * FROM patient_versions
