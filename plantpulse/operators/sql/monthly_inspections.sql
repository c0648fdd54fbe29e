SELECT strftime(timezone('UTC', inspect_date), '%Y-%m') AS month, count(*) AS inspections,
       count(DISTINCT asset_id) AS unique_assets
FROM inspections GROUP BY 1 ORDER BY 1
