WITH o AS (SELECT DISTINCT ON (order_id) * FROM sku_orders),
days AS (
  SELECT CAST(UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM sku_orders),
m AS (
  SELECT *, LEAST(GREATEST(lead_time_days, 1), (SELECT COUNT(*) FROM days)) AS lead FROM product_master WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST,
                             lead_time_days DESC NULLS LAST, reorder_point DESC NULLS LAST) = 1),
daily AS (SELECT sku, order_date AS day, SUM(ordered_qty) AS units FROM o GROUP BY ALL),
w AS (
  SELECT m.sku, d.day, COALESCE(SUM(units), 0) AS units
  FROM m JOIN days d ON d.day + CAST(lead - 1 AS INT) <= (SELECT MAX(day) FROM days)
  LEFT JOIN daily q ON q.sku = m.sku AND q.day BETWEEN d.day AND d.day + CAST(lead - 1 AS INT)
  GROUP BY ALL),
r AS (
  SELECT sku, units, row_number() OVER (PARTITION BY sku ORDER BY units) AS place,
         COUNT(*) OVER (PARTITION BY sku) AS windows
  FROM w),
f AS (
  SELECT sku, lead_time_days, reorder_point, unit_cost,
         100.0 * COUNT(*) FILTER (WHERE units <= reorder_point) / COUNT(*) AS covered_pct,
         CAST(GREATEST(MIN(units) FILTER (WHERE place * 100 >= windows * 95), 0) AS BIGINT) AS recommended_reorder_point
  FROM r JOIN m USING (sku) GROUP BY ALL)
SELECT sku, lead_time_days, reorder_point, CAST(covered_pct AS DOUBLE) AS covered_pct, recommended_reorder_point,
       (recommended_reorder_point - reorder_point) * CAST(unit_cost AS DOUBLE) AS stock_value_change
FROM f
