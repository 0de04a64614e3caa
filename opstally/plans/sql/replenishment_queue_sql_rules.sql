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
srs AS (
  SELECT l.sku, COUNT(*) AS location_count,
         CAST(SUM(l.system_qty) AS BIGINT) AS total_system_qty,
         CAST(SUM(l.physical_qty) AS BIGINT) AS total_physical_qty,
         CAST(SUM(l.system_qty - l.physical_qty) AS BIGINT) AS total_quantity_variance,
         CAST(SUM(h.abs_sum) AS BIGINT) AS total_absolute_quantity_variance,
         CAST(SUM(l.physical_qty * l.unit_cost) AS DOUBLE) AS inventory_value,
         CAST(MAX(l.unit_cost) AS DOUBLE) AS unit_cost,
         CAST(SUM(h.exposure_dec) AS DOUBLE) AS adjustment_exposure
  FROM latest l JOIN hist h USING (sku, location) GROUP BY l.sku),
sbase AS (
  SELECT s.sku, m.product_name, m.category, m.supplier, s.location_count, s.total_system_qty,
         s.total_physical_qty, s.total_quantity_variance, s.total_absolute_quantity_variance,
         s.inventory_value, s.unit_cost, s.adjustment_exposure, d.average_daily_demand,
         s.total_physical_qty / NULLIF(d.average_daily_demand, 0) AS days_of_supply,
         m.reorder_point, m.safety_stock, m.lead_time_days
  FROM srs s JOIN m USING (sku) JOIN demand d USING (sku)),
st AS (
  SELECT quantile_cont(inventory_value, 0.75) AS p_value,
         quantile_cont(adjustment_exposure, 0.75) AS p_exp,
         quantile_cont(unit_cost, 0.75) AS p_cost
  FROM sbase),
sq AS (
  SELECT sbase.*,
         COALESCE(inventory_value >= p_value OR adjustment_exposure >= p_exp OR unit_cost >= p_cost, false)
           AS materiality,
         COALESCE(total_physical_qty <= reorder_point, false) AS reorder_trigger,
         COALESCE(total_physical_qty <= safety_stock, false) AS safety_trigger,
         COALESCE(days_of_supply <= lead_time_days, false) AS lead_trigger
  FROM sbase CROSS JOIN st),
srq AS (
  SELECT sq.*,
         CASE WHEN COALESCE(total_physical_qty = 0 OR days_of_supply <= 0.25 * lead_time_days, false)
                THEN 'Critical'
              WHEN safety_trigger AND lead_trigger AND materiality THEN 'Critical'
              WHEN reorder_trigger AND lead_trigger THEN 'High'
              WHEN reorder_trigger OR lead_trigger OR (materiality AND adjustment_exposure > 0) THEN 'Watch'
              ELSE 'Routine' END AS replenishment_tier
  FROM sq)
SELECT * FROM srq
