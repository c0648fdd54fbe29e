SELECT CASE WHEN anomaly_score >= 0.8 THEN '0.8-1.0 (Normal)'
            WHEN anomaly_score >= 0.6 THEN '0.6-0.8 (Near-Normal)'
            WHEN anomaly_score >= 0.4 THEN '0.4-0.6 (Borderline)'
            WHEN anomaly_score >= 0.2 THEN '0.2-0.4 (Anomalous)'
            ELSE '0.0-0.2 (Highly Anomalous)' END AS bucket,
       count(*) AS n
FROM health_scores WHERE anomaly_score IS NOT NULL
GROUP BY 1 ORDER BY 1
