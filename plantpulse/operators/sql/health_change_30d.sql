WITH m AS (SELECT asset_id, max(score_date) AS md FROM health_scores GROUP BY asset_id),
lt AS (SELECT s.asset_id, max(s.health_score) AS latest
       FROM health_scores s JOIN m ON s.asset_id = m.asset_id AND s.score_date = m.md GROUP BY s.asset_id),
b AS (SELECT asset_id,
             max(health_score) FILTER (WHERE CAST(timezone('UTC', score_date) AS DATE)
                                       BETWEEN DATE '2025-01-15' - 59 AND DATE '2025-01-15' - 30) AS baseline
      FROM health_scores GROUP BY asset_id)
SELECT lt.asset_id, lt.latest, b.baseline,
       CASE WHEN b.baseline IS NULL THEN lt.latest ELSE lt.latest - b.baseline END AS change,
       CASE WHEN b.baseline IS NULL OR b.baseline = 0 THEN 0.0 ELSE (lt.latest - b.baseline) / b.baseline END AS change_pct
FROM lt JOIN b ON b.asset_id = lt.asset_id ORDER BY lt.asset_id
