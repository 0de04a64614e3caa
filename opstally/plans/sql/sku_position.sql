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
period AS (
  SELECT CAST(datediff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 AS INTEGER) AS period_days
  FROM inventory_snapshot),
demand AS (
  SELECT sku, CAST(COALESCE(SUM(ordered_qty), 0) AS BIGINT) AS total_ordered_qty,
         (SELECT period_days FROM period) AS period_days,
         CAST(COALESCE(SUM(ordered_qty), 0) AS DOUBLE) / (SELECT period_days FROM period)
           AS average_daily_demand
  FROM sku_orders WHERE sku IS NOT NULL GROUP BY sku),
pos AS (
  SELECT l.sku, COUNT(*) AS pair_count,
         CAST(SUM(l.system_qty) AS BIGINT) AS total_system_qty,
         CAST(SUM(l.physical_qty) AS BIGINT) AS total_physical_qty,
         CAST(SUM(l.system_qty - l.physical_qty) AS BIGINT) AS total_quantity_variance,
         CAST(SUM(abs(l.system_qty - l.physical_qty)) AS BIGINT) AS total_absolute_quantity_variance,
         CAST(SUM(h.exposure_dec) AS DOUBLE) AS adjustment_exposure
  FROM latest l JOIN hist h USING (sku, location) GROUP BY l.sku),
sp AS (
  SELECT p.sku, p.pair_count, p.total_system_qty, p.total_physical_qty, p.total_quantity_variance,
         p.total_absolute_quantity_variance, p.adjustment_exposure,
         CAST(m.unit_cost AS DOUBLE) AS unit_cost,
         CAST(p.total_physical_qty * m.unit_cost AS DOUBLE) AS inventory_value,
         COALESCE(d.average_daily_demand, 0.0) AS average_daily_demand,
         CASE WHEN COALESCE(d.average_daily_demand, 0.0) > 0
              THEN p.total_physical_qty / d.average_daily_demand ELSE 0.0 END AS days_of_supply,
         m.product_name, m.category, m.supplier, m.lead_time_days, m.reorder_point, m.safety_stock
  FROM pos p JOIN m USING (sku) LEFT JOIN demand d USING (sku))
SELECT sku, pair_count, total_system_qty, total_physical_qty, total_quantity_variance,
       total_absolute_quantity_variance, adjustment_exposure, unit_cost, inventory_value,
       average_daily_demand, days_of_supply
FROM sp
