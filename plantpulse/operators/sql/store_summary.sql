WITH l AS (SELECT * FROM health_scores
           QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY score_date DESC, score_id DESC) = 1)
SELECT (SELECT count(*) FROM assets) AS total_assets,
       (SELECT count(*) FROM inspections) AS total_inspections,
       (SELECT count(*) FROM recommendations WHERE status = 'Open') AS open_recommendations,
       (SELECT count(*) FROM l WHERE health_status = 'Critical') AS critical,
       (SELECT count(*) FROM l WHERE health_status = 'Degraded') AS degraded,
       (SELECT count(*) FROM l WHERE health_status = 'Warning') AS warning,
       (SELECT count(*) FROM l WHERE health_status = 'Good') AS good,
       (SELECT avg(health_score) FROM health_scores) AS avg_health
