WITH latest AS (SELECT * FROM health_scores
                QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY score_date DESC, score_id DESC) = 1),
f AS (SELECT * FROM feature_records QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY feature_id DESC) = 1)
SELECT l.asset_id, l.score_id, CASE health_status WHEN 'Critical' THEN 'High' ELSE 'Medium' END AS priority,
       CASE WHEN health_status = 'Critical' THEN 'CRITICAL: Immediate inspection required. Consider shutting down asset.'
            WHEN health_status = 'Degraded' AND f.crest_factor > 8
                THEN 'High crest factor — probable bearing impacting. Schedule bearing inspection.'
            WHEN health_status = 'Degraded' THEN 'Asset showing signs of degradation. Schedule maintenance within 2 weeks.'
            WHEN f.kurtosis > 6 THEN 'Elevated kurtosis detected — inspect bearings at next opportunity.'
            ELSE 'Increase vibration check frequency. Monitor trend.' END AS action,
       CASE health_status WHEN 'Critical' THEN CAST(timezone('UTC', score_date) AS DATE)
                          WHEN 'Degraded' THEN CAST(timezone('UTC', score_date) AS DATE) + 14 END AS due_date
FROM latest l LEFT JOIN f ON f.inspection_id = l.inspection_id
WHERE health_status IN ('Critical', 'Degraded', 'Warning') AND l.asset_id IN (SELECT asset_id FROM assets)
  AND l.asset_id NOT IN (SELECT asset_id FROM recommendations WHERE status IS DISTINCT FROM 'Closed' AND asset_id IS NOT NULL)
