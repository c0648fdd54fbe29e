SELECT r.rec_id, a.asset_name, a.location, r.priority, r.action, r.rec_date, r.due_date,
       s.health_score, s.health_status
FROM recommendations r
JOIN assets a ON a.asset_id = r.asset_id
LEFT JOIN health_scores s ON s.score_id = r.score_id
WHERE r.status = 'Open'
ORDER BY CASE r.priority WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END, r.due_date ASC NULLS LAST, r.rec_id
