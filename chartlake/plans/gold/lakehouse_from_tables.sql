SELECT health_category, count(*) AS total_patients FROM gold GROUP BY ALL ORDER BY ALL
