SELECT entity, count(hours) AS recovered_batches, count(*) - count(hours) AS waiting_batches,
       coalesce(sum(quarantined_rows) FILTER (hours IS NULL), 0)::BIGINT AS waiting_rows,
       min(landed_at) FILTER (hours IS NULL) AS oldest_waiting, avg(hours) AS mean_wait_hours,
       quantile_cont(hours, 0.5) AS median_wait_hours, quantile_cont(hours, 0.95) AS p95_wait_hours, max(hours) AS max_wait_hours
FROM (
    SELECT entity, landed_at, quarantined_rows, date_diff('microsecond', landed_at, (
               SELECT min(finished_at) FROM recovery_runs
               WHERE status = 'succeeded' AND entity <> 'other' AND list_contains(entities, entity)
                 AND started_at BETWEEN landed_at AND finished_at
           )) / 3600e6 AS hours
    FROM routed_files JOIN bronze_files USING (file_key) WHERE quarantined_rows > 0
)
GROUP BY entity
