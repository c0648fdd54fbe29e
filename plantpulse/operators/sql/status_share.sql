WITH m AS (SELECT asset_id, max(score_date) AS md FROM health_scores GROUP BY asset_id),
l AS (SELECT s.* FROM health_scores s JOIN m ON s.asset_id = m.asset_id AND s.score_date = m.md)
SELECT health_status, count(*) AS asset_count,
       CAST(round(CAST(CAST(100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS pct
FROM l GROUP BY health_status
ORDER BY CASE health_status WHEN 'Critical' THEN 0 WHEN 'Degraded' THEN 1 WHEN 'Warning' THEN 2
                            WHEN 'Good' THEN 3 ELSE 4 END, health_status
