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
  FROM pos p JOIN m USING (sku) LEFT JOIN demand d USING (sku)),
t AS (
  SELECT quantile_cont(inventory_value, 0.75) AS p_value,
         quantile_cont(adjustment_exposure, 0.75) AS p_exp,
         quantile_cont(unit_cost, 0.75) AS p_cost
  FROM sp),
q AS (
  SELECT sp.*,
         COALESCE(inventory_value >= p_value OR adjustment_exposure >= p_exp
                  OR unit_cost >= p_cost, false) AS material,
         COALESCE(total_physical_qty <= reorder_point, false) AS rt,
         COALESCE(total_physical_qty <= safety_stock, false) AS st,
         COALESCE(days_of_supply <= lead_time_days, false) AS lt
  FROM sp CROSS JOIN t),
mx AS (SELECT MAX(adjustment_exposure) AS max_exp, MAX(inventory_value) AS max_val FROM sp),
lc AS (SELECT COUNT(DISTINCT location) AS location_count FROM latest),
tiered AS (
  SELECT q.*, lc.location_count,
         CASE WHEN total_physical_qty = 0 OR COALESCE(days_of_supply <= 0.25 * lead_time_days, false)
                THEN 'critical_empty'
              WHEN st AND lt AND material THEN 'critical_material'
              WHEN rt AND lt THEN 'high'
              WHEN rt OR lt OR (material AND adjustment_exposure > 0) THEN 'watch'
              ELSE 'routine' END AS rule,
         least(100.0,
               COALESCE(45.0 * adjustment_exposure / NULLIF(max_exp, 0), 0.0)
               + CASE WHEN rt OR lt THEN 35.0 ELSE 0.0 END
               + COALESCE(20.0 * inventory_value / NULLIF(max_val, 0), 0.0)) AS score
  FROM q CROSS JOIN mx CROSS JOIN lc),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, sku) AS INTEGER) AS priority_rank,
         CASE WHEN rule LIKE 'critical%' THEN 'Critical' WHEN rule = 'high' THEN 'High'
              WHEN rule = 'watch' THEN 'Watch' ELSE 'Routine' END AS replenishment_tier,
         COALESCE(NULLIF(concat_ws('; ',
           CASE WHEN total_physical_qty = 0 THEN 'out of stock' END, CASE WHEN st THEN 'safety stock reached' END,
           CASE WHEN rt THEN 'reorder point reached' END, CASE WHEN lt THEN 'supply ends within lead time' END,
           CASE WHEN material AND adjustment_exposure > 0 THEN 'costly count differences' END), ''), 'well stocked')
           AS replenishment_reason
  FROM tiered)
SELECT priority_rank, sku, product_name, category, supplier, location_count,
       total_system_qty, total_physical_qty, total_quantity_variance,
       total_absolute_quantity_variance, round(unit_cost, 2) AS unit_cost,
       round(inventory_value, 2) AS inventory_value,
       round(adjustment_exposure, 2) AS adjustment_exposure,
       round(average_daily_demand, 2) AS average_daily_demand,
       round(days_of_supply, 2) AS days_of_supply, reorder_point, safety_stock, lead_time_days,
       CASE WHEN rt THEN 'Y' ELSE 'N' END AS reorder_point_trigger, CASE WHEN st THEN 'Y' ELSE 'N' END AS safety_stock_trigger,
       CASE WHEN lt THEN 'Y' ELSE 'N' END AS lead_time_trigger, CASE WHEN material THEN 'Y' ELSE 'N' END AS materiality_flag,
       replenishment_tier, replenishment_reason,
       CASE WHEN replenishment_tier IN ('Critical', 'High') THEN 'Y' ELSE 'N' END AS action_flag,
       round(score, 2) AS priority_score
FROM ranked
