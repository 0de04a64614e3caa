WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders),
rec AS (
  SELECT order_id, CAST(COALESCE(SUM(cash_received), 0) AS DECIMAL(18,2)) AS total_collected
  FROM cash_receipts GROUP BY order_id),
unc AS (
  SELECT CAST(date_trunc('month', e.order_date) AS DATE) AS sales_month,
         CAST(COALESCE(SUM(e.revenue - COALESCE(r.total_collected, 0)), 0) AS DECIMAL(18,2))
           AS sales_not_collected
  FROM e LEFT JOIN rec r USING (order_id) WHERE e.order_date IS NOT NULL GROUP BY 1)
SELECT * FROM unc
