SELECT * EXCLUDE (health_category, landed_at) FROM gold
