WITH m AS (SELECT asset_id, max(score_date) AS md FROM health_scores GROUP BY asset_id),
l AS (SELECT s.* FROM health_scores s JOIN m ON s.asset_id = m.asset_id AND s.score_date = m.md)
SELECT count(DISTINCT asset_id) AS total_assets,
       CAST(round(CAST(CAST(avg(health_score) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_health_score,
       count(*) FILTER (WHERE health_status = 'Critical') AS critical_count,
       count(*) FILTER (WHERE health_status = 'Degraded') AS degraded_count,
       count(*) FILTER (WHERE health_status = 'Warning') AS warning_count,
       count(*) FILTER (WHERE health_status = 'Good') AS good_count,
       CAST(round(CAST(CAST(100.0::DOUBLE * count(*) FILTER (WHERE health_status IN ('Good', 'Warning')) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS healthy_pct
FROM l
