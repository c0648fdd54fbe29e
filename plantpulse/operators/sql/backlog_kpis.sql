WITH o AS (SELECT * FROM recommendations WHERE status = 'Open')
SELECT priority, count(*) AS n,
       (SELECT count(*) FROM o) AS total_open,
       (SELECT count(*) FROM o WHERE priority = 'High') AS high_open,
       (SELECT count(*) FROM o WHERE due_date < DATE '2025-01-15') AS overdue
FROM o GROUP BY priority ORDER BY priority NULLS FIRST
