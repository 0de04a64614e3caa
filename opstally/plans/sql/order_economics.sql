WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders)
SELECT * FROM e
