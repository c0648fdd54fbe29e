SELECT s.score_id, s.score_date, s.health_score, s.health_status, s.anomaly_score, s.fault_type,
       a.asset_name, a.location
FROM health_scores s LEFT JOIN assets a ON a.asset_id = s.asset_id
WHERE s.asset_id = 'A00-CMP-000001'
ORDER BY s.score_date, s.score_id
