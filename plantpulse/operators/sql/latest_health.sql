-- Every score at its asset's greatest score_date, for registered assets, worst first.
WITH m AS (SELECT asset_id, max(score_date) AS md FROM health_scores GROUP BY asset_id)
SELECT s.score_id, s.asset_id, a.asset_name, a.asset_type, a.location, s.score_date AS last_checked,
       s.health_score, s.health_status, s.fault_type, s.fault_confidence
FROM health_scores s
JOIN m ON s.asset_id = m.asset_id AND s.score_date = m.md
JOIN assets a ON a.asset_id = s.asset_id
ORDER BY s.health_score, s.score_id
