SELECT r.rec_id, a.asset_name, r.priority, r.action, r.due_date,
       CAST(date_diff('day', r.due_date, DATE '2025-01-15') AS INTEGER) AS days_overdue
FROM recommendations r JOIN assets a ON a.asset_id = r.asset_id
WHERE r.status = 'Open' AND r.due_date IS NOT NULL AND r.due_date < DATE '2025-01-15'
ORDER BY days_overdue DESC, r.rec_id
