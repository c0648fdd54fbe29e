SELECT r.rec_id, r.asset_id, a.asset_name, r.priority, r.status, r.due_date, s.health_score,
       CAST(CASE WHEN r.status = 'Open' AND r.due_date < DATE '2025-01-15'
                 THEN date_diff('day', r.due_date, DATE '2025-01-15') ELSE 0 END AS INTEGER) AS days_overdue
FROM recommendations r
JOIN assets a ON a.asset_id = r.asset_id
LEFT JOIN health_scores s ON s.score_id = r.score_id
ORDER BY r.rec_id
