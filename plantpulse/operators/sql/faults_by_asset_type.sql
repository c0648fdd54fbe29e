SELECT a.asset_type, s.fault_type, count(*) AS n
FROM health_scores s JOIN assets a ON a.asset_id = s.asset_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
