SELECT inspector, count(*) AS inspections_done, count(DISTINCT asset_id) AS unique_assets,
       min(inspect_date) AS first_inspection, max(inspect_date) AS latest_inspection
FROM inspections WHERE inspector IS NOT NULL AND inspector <> ''
GROUP BY inspector ORDER BY inspections_done DESC, inspector
