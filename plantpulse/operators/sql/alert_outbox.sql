WITH latest AS (SELECT * FROM health_scores
                QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY score_date DESC, score_id DESC) = 1),
due AS (SELECT l.*, coalesce(a.asset_name, l.asset_id) AS asset_name,
               CASE health_status WHEN 'Critical' THEN 'HIGH' ELSE 'MEDIUM' END AS priority
        FROM latest l LEFT JOIN assets a ON a.asset_id = l.asset_id
        WHERE health_status IN ('Critical', 'Degraded')
          AND NOT EXISTS (SELECT 1 FROM alert_log g WHERE g.asset_id = l.asset_id
                          AND CAST(timezone('UTC', g.sent_at) AS DATE) = CAST(timezone('UTC', l.score_date) AS DATE)))
SELECT asset_id, channel, priority,
       '[' || priority || '] Asset alert - ' || asset_name || ' is ' || health_status || ' (score: '
           || CAST(round(CAST(CAST(health_score AS VARCHAR) AS DECIMAL(18, 6)), 1) AS DECIMAL(18, 1)) || ')' AS subject,
       asset_name, health_status, health_score, coalesce(nullif(fault_type, ''), 'Unknown') AS fault_type,
       CASE health_status WHEN 'Critical' THEN 'CRITICAL: Immediate inspection required. Consider shutting down asset.'
            ELSE 'Asset showing signs of degradation. Schedule maintenance within 2 weeks.' END AS action, score_date
FROM due, (SELECT unnest(['log', 'email', 'slack', 'teams']) AS channel)
