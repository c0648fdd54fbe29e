SELECT asset_id, CAST(rk AS INTEGER) AS rank, score_id, score_date, health_score, health_status
FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY score_date DESC, score_id DESC) AS rk
      FROM health_scores)
WHERE rk <= 100
