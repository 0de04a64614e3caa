WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders),
rbm AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
         CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
  FROM e WHERE order_date IS NOT NULL GROUP BY 1)
SELECT * FROM rbm
