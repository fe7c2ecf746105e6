SELECT count(*) AS gold_rows, avg(n) AS mean_encounters, quantile_cont(n, 0.5) AS median_encounters,
       quantile_cont(n, 0.9) AS p90_encounters, quantile_cont(n, 0.99) AS p99_encounters, max(n) AS max_encounters,
       CASE WHEN max(n) > min(n) THEN avg(pow(n - mean, 3)) / pow(avg(pow(n - mean, 2)), 1.5) END AS skewness
FROM (SELECT total_encounters AS n, avg(total_encounters) OVER () AS mean FROM gold)
