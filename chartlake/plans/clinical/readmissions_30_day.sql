WITH stays AS (
    SELECT patient, started, max(stopped) AS ended FROM encounter_rows
    WHERE code = 'inpatient' AND patient IS NOT NULL AND stopped >= started GROUP BY ALL
)
SELECT strftime(ended, '%Y-%m') AS month, count(*) AS stays, count(*) FILTER (again) AS readmitted, avg(again::INTEGER) AS readmission_rate
FROM (
    SELECT ended, EXISTS (
        FROM stays later WHERE later.patient = s.patient AND later.started > s.ended AND later.started <= s.ended + INTERVAL 720 HOUR
    ) AS again
    FROM stays s
)
GROUP BY ALL
