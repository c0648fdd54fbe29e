SELECT a.asset_id, a.asset_name, a.location, l.last_inspection,
       CAST(trunc((epoch_us(TIMESTAMP '2025-01-15 00:00:00') - epoch_us(l.last_inspection)) / 86400000000.0)
            AS INTEGER) AS days_since
FROM assets a
LEFT JOIN (SELECT asset_id, max(inspect_date) AS last_inspection FROM inspections GROUP BY asset_id) l
  ON l.asset_id = a.asset_id
ORDER BY days_since DESC NULLS FIRST, a.asset_id
