WITH last AS (SELECT MAX(snapshot_date) AS day FROM inventory_snapshot),
runs AS (
  SELECT 'now' AS run, DATE '9999-12-31' AS until FROM last
  UNION ALL SELECT 'then', day - 7 FROM last),
v AS (
  SELECT run, s.* FROM inventory_snapshot s JOIN runs ON snapshot_date <= until
  WHERE sku IS NOT NULL AND location IS NOT NULL AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
latest AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY run, sku, location ORDER BY snapshot_date DESC, system_qty DESC, physical_qty DESC) = 1),
exposure AS (
  SELECT run, sku, CAST(SUM(abs(system_qty - physical_qty) * COALESCE(unit_cost, 0)) AS DOUBLE) AS exposure
  FROM v GROUP BY run, sku),
physical AS (SELECT run, sku, SUM(physical_qty) AS units FROM latest GROUP BY run, sku),
period AS (
  SELECT run, datediff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 AS days
  FROM inventory_snapshot JOIN runs ON snapshot_date <= until GROUP BY run),
demand AS (
  SELECT run, sku, CAST(SUM(ordered_qty) AS DOUBLE) / ANY_VALUE(days) AS daily
  FROM sku_orders JOIN runs ON order_date <= until JOIN period USING (run) GROUP BY run, sku),
m AS (
  SELECT * FROM product_master WHERE sku IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) = 1),
position AS (
  SELECT run, sku, units, exposure, CAST(unit_cost AS DOUBLE) AS cost, CAST(units * unit_cost AS DOUBLE) AS value,
         CASE WHEN daily > 0 THEN units / daily ELSE 0.0 END AS supply, lead_time_days, reorder_point, safety_stock
  FROM physical JOIN exposure USING (run, sku) JOIN m USING (sku) LEFT JOIN demand USING (run, sku)),
thresholds AS (
  SELECT run, quantile_cont(value, 0.75) AS t_value, quantile_cont(exposure, 0.75) AS t_exposure,
         quantile_cont(cost, 0.75) AS t_cost
  FROM position GROUP BY run),
flags AS (
  SELECT *, COALESCE(value >= t_value OR exposure >= t_exposure OR cost >= t_cost, false) AS material,
         COALESCE(units <= reorder_point, false) AS reorder, COALESCE(units <= safety_stock, false) AS safety,
         COALESCE(supply <= lead_time_days, false) AS lead
  FROM position JOIN thresholds USING (run)),
tiers AS (
  SELECT run, sku, CASE WHEN units = 0 OR COALESCE(supply <= 0.25 * lead_time_days, false)
                          OR (safety AND lead AND material) THEN 1
                        WHEN reorder AND lead THEN 2
                        WHEN reorder OR lead OR (material AND exposure > 0) THEN 3 ELSE 4 END AS tier
  FROM flags)
SELECT n.sku, ['Critical', 'High', 'Watch', 'Routine'][t.tier] AS previous_tier,
       ['Critical', 'High', 'Watch', 'Routine'][n.tier] AS current_tier,
       CASE WHEN t.tier IS NULL THEN 'new' WHEN n.tier < t.tier THEN 'escalated' ELSE 'eased' END AS tier_change
FROM (SELECT * FROM tiers WHERE run = 'now') n LEFT JOIN (SELECT * FROM tiers WHERE run = 'then') t USING (sku)
WHERE n.tier IS DISTINCT FROM t.tier
