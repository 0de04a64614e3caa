WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
hist AS (
  SELECT sku, location, COUNT(*) AS snapshot_rows,
         SUM(abs(system_qty - physical_qty) * COALESCE(unit_cost, 0)) AS exposure_dec,
         CAST(COUNT(*) FILTER (WHERE system_qty <> physical_qty) AS BIGINT) AS events,
         CAST(SUM(abs(system_qty - physical_qty)) AS BIGINT) AS abs_sum,
         CAST(SUM(greatest(physical_qty, 1) - abs(system_qty - physical_qty)) AS BIGINT) AS acc_num,
         CAST(SUM(greatest(physical_qty, 1)) AS BIGINT) AS acc_den,
         MAX(zone) AS zone_max
  FROM v GROUP BY sku, location),
recur AS (
  SELECT location, CAST(COUNT(*) FILTER (WHERE events >= 2) AS BIGINT) AS recurring_variance_pairs,
         CASE WHEN COUNT(*) FILTER (WHERE events >= 2) >= 2 THEN 'Y' ELSE 'N' END
           AS location_recurrence_flag
  FROM hist GROUP BY location)
SELECT location, recurring_variance_pairs, location_recurrence_flag FROM recur
