WITH period AS (SELECT MIN(snapshot_date) AS first_day, MAX(snapshot_date) AS last_day FROM inventory_snapshot),
v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, sku, location
                             ORDER BY system_qty DESC, physical_qty DESC) = 1),
m AS (
  SELECT sku, CAST(unit_cost AS DOUBLE) AS cost FROM product_master WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) = 1),
o AS (
  SELECT sku, SUM(shipped_qty) FILTER (WHERE order_date BETWEEN first_day AND last_day) AS shipped,
         MAX(order_date) AS last_order_date
  FROM (SELECT DISTINCT ON (order_id) * FROM sku_orders) CROSS JOIN period GROUP BY sku),
r AS (
  SELECT sku, ANY_VALUE(cost) * SUM(physical_qty) / ANY_VALUE(datediff('day', first_day, last_day) + 1)
                AS average_inventory_value, ANY_VALUE(cost) AS cost
  FROM v JOIN m USING (sku) CROSS JOIN period GROUP BY sku)
SELECT sku, average_inventory_value, cost * COALESCE(shipped, 0) AS cost_of_goods_shipped,
       CASE WHEN average_inventory_value > 0 THEN cost * COALESCE(shipped, 0) / average_inventory_value END
         AS inventory_turnover, last_order_date
FROM r LEFT JOIN o USING (sku)
