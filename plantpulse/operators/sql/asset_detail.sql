WITH l AS (SELECT * FROM health_scores
           QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY score_date DESC, score_id DESC) = 1),
i AS (SELECT asset_id, count(*) AS n FROM inspections GROUP BY asset_id),
o AS (SELECT asset_id, count(*) AS n FROM recommendations WHERE status = 'Open' GROUP BY asset_id)
SELECT a.asset_id, a.asset_name, a.asset_type, l.health_score AS latest_score, l.health_status AS latest_status,
       l.score_date AS latest_date, coalesce(i.n, 0) AS n_inspections, coalesce(o.n, 0) AS open_actions
FROM assets a
LEFT JOIN l ON l.asset_id = a.asset_id
LEFT JOIN i ON i.asset_id = a.asset_id
LEFT JOIN o ON o.asset_id = a.asset_id
ORDER BY a.asset_id
