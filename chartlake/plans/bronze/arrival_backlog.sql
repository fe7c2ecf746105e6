WITH periods(period, until) AS (
    VALUES (1, '2023-07-01'::TIMESTAMP), (2, '2024-01-01'), (3, '2024-07-01'), (4, 'infinity')
), keys AS (
    SELECT period, coalesce(landed_at < until, false) AS landed, coalesce(announced_at < until, false) AS announced,
           clean_rows + quarantined_rows AS total_rows
    FROM (SELECT * FROM routed_files JOIN bronze_files USING (file_key))
    FULL JOIN (
        SELECT file_key, min(event_time) AS announced_at
        FROM (SELECT unnest(records).object_key AS file_key, event_time FROM arrival_events)
        WHERE file_key IS NOT NULL GROUP BY file_key
    ) USING (file_key), periods
)
SELECT period, count(*) FILTER (landed AND announced) AS routed_files,
       coalesce(sum(total_rows) FILTER (landed AND announced), 0)::BIGINT AS routed_rows,
       count(*) FILTER (landed AND NOT announced) AS waiting_files, count(*) FILTER (announced AND NOT landed) AS waiting_notices
FROM periods LEFT JOIN keys USING (period) GROUP BY period
