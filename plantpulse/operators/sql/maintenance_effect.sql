SELECT r.rec_id, r.asset_id, r.action, b.health_score AS health_before, a.health_score AS health_after,
       a.score_date AS checked_at, a.health_score - b.health_score AS change
FROM recommendations r
LEFT JOIN LATERAL (SELECT health_score FROM health_scores s
                   WHERE s.asset_id = r.asset_id AND s.health_status IS DISTINCT FROM 'Unknown' AND s.score_date <= r.rec_date
                   ORDER BY score_date DESC, score_id DESC LIMIT 1) b ON true
LEFT JOIN LATERAL (SELECT health_score, score_date FROM health_scores s
                   WHERE s.asset_id = r.asset_id AND s.health_status IS DISTINCT FROM 'Unknown' AND s.score_date > r.closed_date
                   ORDER BY score_date, score_id LIMIT 1) a ON true
WHERE r.status = 'Closed' AND r.closed_date IS NOT NULL
