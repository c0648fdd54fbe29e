SELECT asset_id, CAST(timezone('UTC', score_date) AS DATE) AS day, CAST(round(CAST(CAST(avg(health_score) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS avg_score,
       min(health_score) AS min_score, max(health_score) AS max_score, count(*) AS n
FROM health_scores GROUP BY 1, 2 ORDER BY 1, 2
