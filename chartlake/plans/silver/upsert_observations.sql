SELECT id, observed_at, patient, encounter, code, value, units, landed_at FROM current_observations
