WITH g AS (SELECT asset_id, avg(health_score) AS mean_score, min(health_score) AS min_score
           FROM health_scores GROUP BY asset_id),
l AS (SELECT asset_id, health_score AS current FROM health_scores
      QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY score_date DESC, score_id DESC) = 1)
SELECT l.asset_id, l.current, g.mean_score, g.min_score,
       CASE WHEN l.current < g.mean_score THEN 'Declining' ELSE 'Stable' END AS trend
FROM l JOIN g ON g.asset_id = l.asset_id ORDER BY l.asset_id
