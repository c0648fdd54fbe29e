SELECT strftime(timezone('UTC', closed_date), '%Y-%m') AS month, count(*) AS closed,
       CAST(round(CAST(CAST(avg((epoch_us(closed_date) - epoch_us(rec_date)) / 86400000000.0) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS avg_days_to_close
FROM recommendations WHERE status = 'Closed' AND closed_date IS NOT NULL
GROUP BY 1 ORDER BY 1
