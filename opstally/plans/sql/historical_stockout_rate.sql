WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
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
  FROM sku_orders WHERE sku IS NOT NULL GROUP BY sku)
, obs AS (
  SELECT v.physical_qty <= m.reorder_point
         OR COALESCE(CAST(v.physical_qty AS DOUBLE) / NULLIF(d.average_daily_demand, 0), 0.0)
            <= m.lead_time_days AS breach
  FROM v JOIN m USING (sku) LEFT JOIN demand d USING (sku))
SELECT COUNT(*) AS observations, CAST(COUNT(*) FILTER (WHERE breach) AS BIGINT) AS breaches,
       COALESCE(100.0 * COUNT(*) FILTER (WHERE breach) / NULLIF(COUNT(*), 0), 0.0)
         AS historical_stockout_observation_rate_pct
FROM obs
