WITH s AS (
  SELECT score_id, asset_id, score_date, health_score,
         lag(health_score) OVER (PARTITION BY asset_id ORDER BY score_date, score_id) AS prev_score
  FROM health_scores)
SELECT s.score_id, s.asset_id, a.asset_name, s.score_date, s.prev_score, s.health_score,
       CAST(round(CAST(CAST(s.health_score - s.prev_score AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS change
FROM s JOIN assets a ON a.asset_id = s.asset_id
WHERE s.health_score - s.prev_score <= -10
ORDER BY s.health_score - s.prev_score, s.score_id
