WITH period AS (
  SELECT CAST(datediff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 AS INTEGER) AS period_days
  FROM inventory_snapshot),
demand AS (
  SELECT sku, CAST(COALESCE(SUM(ordered_qty), 0) AS BIGINT) AS total_ordered_qty,
         (SELECT period_days FROM period) AS period_days,
         CAST(COALESCE(SUM(ordered_qty), 0) AS DOUBLE) / (SELECT period_days FROM period)
           AS average_daily_demand
  FROM sku_orders WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, total_ordered_qty, period_days, average_daily_demand FROM demand
