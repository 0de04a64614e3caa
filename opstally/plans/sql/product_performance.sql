WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders)
, pp AS (
  SELECT product, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(COALESCE(SUM(cogs), 0) AS DECIMAL(18,2)) AS cogs,
         CAST(COALESCE(SUM(gross_profit), 0) AS DECIMAL(18,2)) AS gross_profit
  FROM e GROUP BY product)
SELECT product, revenue, cogs, gross_profit,
       round(100.0 * CAST(gross_profit AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0), 2)
         AS gross_margin_pct
FROM pp
