WITH stock AS (
  SELECT sku, snapshot_date AS day, SUM(physical_qty) AS stock_qty
  FROM (SELECT * FROM inventory_snapshot
        WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
          AND system_qty IS NOT NULL AND physical_qty IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, sku, location
                                   ORDER BY system_qty DESC, physical_qty DESC) = 1)
  GROUP BY ALL),
o AS (SELECT DISTINCT ON (order_id) * FROM sku_orders),
m AS (
  SELECT sku, safety_stock FROM product_master WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST,
                             safety_stock DESC NULLS LAST) = 1),
short AS (
  SELECT sku, day, stock_qty, lag(day) OVER (PARTITION BY sku ORDER BY day) AS before
  FROM stock JOIN m USING (sku) WHERE stock_qty <= safety_stock),
runs AS (
  SELECT *, SUM(CASE WHEN before = day - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY sku ORDER BY day) AS run FROM short),
e AS (
  SELECT sku, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INT) AS days_short,
         CAST(MIN(stock_qty) AS BIGINT) AS lowest_qty
  FROM runs GROUP BY sku, run)
SELECT e.*, CAST(COALESCE((SELECT SUM(ordered_qty) FROM o WHERE o.sku = e.sku
                           AND o.order_date BETWEEN e.first_day AND e.last_day), 0) AS BIGINT) AS ordered_qty,
       last_day = (SELECT MAX(snapshot_date) FROM inventory_snapshot) AS still_short
FROM e
