WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders)
SELECT (SELECT COUNT(*) FROM sales_orders) AS sales_orders_rows,
       (SELECT COUNT(*) FROM cash_receipts) AS cash_receipts_rows,
       (SELECT COUNT(*) FROM operating_expenses) AS operating_expenses_rows,
       (SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) FROM e) AS total_revenue,
       (SELECT CAST(COALESCE(SUM(cash_received), 0) AS DECIMAL(18,2)) FROM cash_receipts)
         AS total_cash_received
