WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders),
rbm AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
         CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS revenue
  FROM e WHERE order_date IS NOT NULL GROUP BY 1),
cash AS (
  SELECT CAST(date_trunc('month', receipt_date) AS DATE) AS month,
         CAST(COALESCE(SUM(cash_received), 0) AS DECIMAL(18,2)) AS cash_received
  FROM cash_receipts WHERE receipt_date IS NOT NULL GROUP BY 1),
exps AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS operating_expenses
  FROM operating_expenses WHERE expense_date IS NOT NULL GROUP BY 1),
sb AS (SELECT sales_month AS month, revenue AS revenue_booked FROM rbm),
cfj AS (
  SELECT b.month, CAST(COALESCE(b.revenue_booked, 0) AS DECIMAL(18,2)) AS revenue_booked,
         CAST(COALESCE(c.cash_received, 0) AS DECIMAL(18,2)) AS cash_received,
         CAST(COALESCE(x.operating_expenses, 0) AS DECIMAL(18,2)) AS operating_expenses
  FROM sb b LEFT JOIN cash c USING (month) LEFT JOIN exps x USING (month)),
cf AS (
  SELECT month, revenue_booked, cash_received, operating_expenses,
         CAST(cash_received - operating_expenses AS DECIMAL(18,2)) AS operating_cash_flow,
         CAST(revenue_booked - cash_received AS DECIMAL(18,2)) AS sales_booked_minus_cash_received,
         CAST(SUM(cash_received - operating_expenses) OVER (
           ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
           AS cumulative_operating_cash_flow
  FROM cfj),
rec AS (
  SELECT order_id, CAST(COALESCE(SUM(cash_received), 0) AS DECIMAL(18,2)) AS total_collected
  FROM cash_receipts GROUP BY order_id)
SELECT 'cash_flow_summary' AS report_name, (SELECT COUNT(*) FROM cf) AS row_count
UNION ALL SELECT 'monthly_financial_summary', (SELECT COUNT(*) FROM rbm)
UNION ALL SELECT 'product_performance', (SELECT COUNT(DISTINCT COALESCE(product, '<null>')) FROM sales_orders)
UNION ALL SELECT 'receivables_aging', (SELECT COUNT(*) FROM (
  SELECT o.order_id FROM (SELECT order_id, order_date, payment_terms_days, SUM(revenue) AS v FROM e
                          GROUP BY order_id, order_date, payment_terms_days) o
  LEFT JOIN rec r USING (order_id) WHERE o.v - COALESCE(r.total_collected, 0) > 0))
