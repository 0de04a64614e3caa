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
ch AS (
  SELECT sku, location,
    CAST(COUNT(*) FILTER (WHERE upper(trim(scheduled_flag, ' 	

')) = 'Y') AS BIGINT) AS count_records,
    CAST(COUNT(*) FILTER (WHERE upper(trim(scheduled_flag, ' 	

')) = 'Y'
                            AND upper(trim(completed_flag, ' 	

')) = 'Y') AS BIGINT) AS completed_count,
    CAST(COUNT(*) FILTER (WHERE upper(trim(scheduled_flag, ' 	

')) = 'Y'
                            AND upper(trim(completed_flag, ' 	

')) = 'Y'
                            AND upper(trim(recount_flag, ' 	

')) = 'Y') AS BIGINT) AS recount_count
  FROM cycle_counts WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location),
loc AS (
  SELECT h.location, MAX(h.zone_max) AS zone, COUNT(*) AS sku_location_records,
         CAST(round(SUM(h.exposure_dec), 2) AS DOUBLE) AS total_adjustment_value,
         round(100.0 * SUM(h.acc_num) / SUM(h.acc_den), 2) AS average_inventory_accuracy,
         CAST(COUNT(*) FILTER (WHERE h.events >= 2) AS BIGINT) AS recurring_variance_pairs
  FROM hist h GROUP BY h.location),
lrc AS (SELECT location, CAST(SUM(recount_count) AS BIGINT) AS rc FROM ch GROUP BY location),
lmv AS (SELECT location, COUNT(*) AS mv FROM stock_movements WHERE location IS NOT NULL GROUP BY location),
ls AS (
  SELECT loc.zone, loc.location, loc.sku_location_records, loc.total_adjustment_value,
         loc.average_inventory_accuracy, loc.recurring_variance_pairs,
         CAST(COALESCE(lrc.rc, 0) AS BIGINT) AS recount_count,
         CAST(COALESCE(lmv.mv, 0) AS BIGINT) AS transaction_volume,
         CAST(row_number() OVER (ORDER BY loc.total_adjustment_value DESC, loc.location) AS INTEGER)
           AS priority_rank
  FROM loc LEFT JOIN lrc USING (location) LEFT JOIN lmv USING (location))
SELECT location, zone, total_adjustment_value, priority_rank FROM ls
WHERE total_adjustment_value > 0
