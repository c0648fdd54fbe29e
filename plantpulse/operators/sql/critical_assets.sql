WITH l AS (
  SELECT s.* FROM health_scores s JOIN assets a ON a.asset_id = s.asset_id
  QUALIFY row_number() OVER (PARTITION BY s.asset_id ORDER BY s.score_date DESC, s.score_id DESC) = 1)
SELECT l.asset_id, a.asset_name, l.score_id, l.score_date, l.health_score, l.health_status, l.fault_type
FROM l JOIN assets a ON a.asset_id = l.asset_id
WHERE l.health_status IN ('Critical', 'Degraded')
ORDER BY l.health_score, l.asset_id
