SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.due_date ASC NULLS FIRST, r.rec_id) AS INTEGER) AS rank,
         r.rec_id, r.asset_id, a.asset_name, a.location, r.priority, r.action, r.due_date, r.rec_date
  FROM recommendations r JOIN assets a ON a.asset_id = r.asset_id
  WHERE r.status = 'Open' AND r.priority = 'High')
WHERE rank <= 50 ORDER BY rank
