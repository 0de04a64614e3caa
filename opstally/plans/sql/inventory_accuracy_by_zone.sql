WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
hist AS (
  SELECT sku, location, COUNT(*) AS snapshot_rows,
         SUM(abs(system_qty - physical_qty) * COALESCE(unit_cost, 0)) AS exposure_dec,
         COUNT(*) FILTER (WHERE system_qty <> physical_qty) AS events,
         SUM(greatest(physical_qty, 1) - abs(system_qty - physical_qty)) AS acc_num,
         SUM(greatest(physical_qty, 1)) AS acc_den,
         MAX(zone) AS zone_max
  FROM v GROUP BY sku, location),
zones AS (SELECT location, MAX(zone_max) AS zone FROM hist GROUP BY location)
SELECT z.zone, COUNT(DISTINCT h.location) AS locations, COUNT(*) AS sku_location_pairs,
       CAST(SUM(h.snapshot_rows) AS BIGINT) AS snapshot_rows,
       CAST(round(SUM(h.exposure_dec), 2) AS DOUBLE) AS adjustment_exposure,
       round(COALESCE(100.0 * CAST(SUM(h.acc_num) AS DOUBLE) / NULLIF(CAST(SUM(h.acc_den) AS DOUBLE), 0), 0.0), 2)
         AS inventory_accuracy_pct,
       CAST(COUNT(*) FILTER (WHERE h.events >= 2) AS BIGINT) AS recurring_variance_pairs
FROM hist h LEFT JOIN zones z USING (location)
GROUP BY z.zone
