WITH r AS (SELECT * FROM sensor_log QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ingested_at DESC) = 1),
f AS (SELECT count(*) FILTER (WHERE fault_type IS DISTINCT FROM 'Normal') AS nf, count(*) AS n FROM health_scores),
c AS (SELECT fault_type FROM health_scores
      WHERE fault_type IS NOT NULL AND fault_type NOT IN ('Normal', '')
      GROUP BY fault_type ORDER BY count(*) DESC, fault_type LIMIT 1)
SELECT CASE WHEN n > 0 THEN 100.0::DOUBLE * nf / n ELSE 0.0 END AS fault_rate_pct,
       (SELECT fault_type FROM c) AS most_common_fault,
       CASE WHEN nf > 0 THEN coalesce((SELECT sum(tool_wear_min) FROM r), 0) / nf ELSE 0.0 END AS mtbf
FROM f
