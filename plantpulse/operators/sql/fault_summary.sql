SELECT fault_type, count(*) AS occurrences,
       CAST(round(CAST(CAST(100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS pct,
       CAST(round(CAST(CAST(avg(health_score) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_health_score,
       CAST(round(CAST(CAST(avg(fault_confidence) AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE) AS avg_confidence
FROM health_scores WHERE fault_type IS NOT NULL AND fault_type <> ''
GROUP BY fault_type ORDER BY occurrences DESC, fault_type
