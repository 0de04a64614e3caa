WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, location
      ORDER BY snapshot_date DESC, system_qty DESC, physical_qty DESC,
               unit_cost DESC NULLS LAST, zone DESC NULLS LAST) AS rn
    FROM v) WHERE rn = 1),
hist AS (
  SELECT sku, location, COUNT(*) AS snapshot_rows,
         SUM(abs(system_qty - physical_qty) * COALESCE(unit_cost, 0)) AS exposure_dec,
         CAST(COUNT(*) FILTER (WHERE system_qty <> physical_qty) AS BIGINT) AS events,
         CAST(SUM(abs(system_qty - physical_qty)) AS BIGINT) AS abs_sum,
         CAST(SUM(greatest(physical_qty, 1) - abs(system_qty - physical_qty)) AS BIGINT) AS acc_num,
         CAST(SUM(greatest(physical_qty, 1)) AS BIGINT) AS acc_den,
         MAX(zone) AS zone_max
  FROM v GROUP BY sku, location),
m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
    FROM product_master WHERE sku IS NOT NULL) WHERE rn = 1),
vol AS (
  SELECT sku, location, COUNT(*) AS transaction_volume
  FROM stock_movements WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location),
recur AS (
  SELECT location, CAST(COUNT(*) FILTER (WHERE events >= 2) AS BIGINT) AS recurring_variance_pairs,
         CASE WHEN COUNT(*) FILTER (WHERE events >= 2) >= 2 THEN 'Y' ELSE 'N' END
           AS location_recurrence_flag
  FROM hist GROUP BY location),
sch AS (
  SELECT sku, location, COUNT(*) AS count_records,
         COUNT(*) FILTER (WHERE completed_flag = 'Y') AS done,
         CAST(COUNT(*) FILTER (WHERE completed_flag = 'Y' AND recount_flag = 'Y') AS BIGINT) AS recount_count
  FROM cycle_counts WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location),
sp75 AS (SELECT quantile_cont(CAST(exposure_dec AS DOUBLE), 0.75) AS p_e FROM hist),
scq0 AS (
  SELECT l.sku, m.product_name, m.category, l.location, l.zone,
         l.system_qty AS latest_system_qty, l.physical_qty AS latest_physical_qty,
         l.system_qty - l.physical_qty AS quantity_variance,
         abs(l.system_qty - l.physical_qty) AS absolute_quantity_variance,
         CAST(l.unit_cost AS DOUBLE) AS unit_cost,
         CAST(l.physical_qty * l.unit_cost AS DOUBLE) AS inventory_value,
         CAST(h.exposure_dec AS DOUBLE) AS location_adjustment_exposure,
         h.events AS variance_event_count, h.events >= 2 AS recurring_variance,
         sch.count_records, sch.recount_count,
         100.0 * sch.recount_count / NULLIF(sch.done, 0) AS recount_rate,
         vol.transaction_volume,
         COALESCE(r.location_recurrence_flag = 'Y', false) AS location_recurrence_flag, sp75.p_e
  FROM latest l JOIN m USING (sku) JOIN hist h USING (sku, location) JOIN sch USING (sku, location)
  JOIN vol USING (sku, location) LEFT JOIN recur r USING (location) CROSS JOIN sp75),
scq AS (
  SELECT sku, product_name, category, location, zone, latest_system_qty, latest_physical_qty,
         quantity_variance, absolute_quantity_variance, unit_cost, inventory_value,
         location_adjustment_exposure, variance_event_count, recurring_variance, count_records,
         recount_count, recount_rate, transaction_volume, location_recurrence_flag,
         CASE WHEN recurring_variance AND absolute_quantity_variance >= 2 AND recount_count >= 3
                   AND location_recurrence_flag THEN 'Critical'
              WHEN recurring_variance AND (recount_count >= 2
                   OR COALESCE(location_adjustment_exposure >= p_e, false)) THEN 'High'
              WHEN recurring_variance OR recount_count > 0 OR absolute_quantity_variance > 0 THEN 'Watch'
              ELSE 'Routine' END AS control_tier
  FROM scq0)
SELECT * FROM scq
