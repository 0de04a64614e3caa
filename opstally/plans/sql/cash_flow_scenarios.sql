WITH s AS (
  SELECT * FROM (VALUES ('baseline', 0, 0), ('slow_collections', 30, 0), ('higher_expenses', 0, 10), ('both', 30, 10))
    t(scenario, delay, growth)),
cash AS (
  SELECT scenario, CAST(date_trunc('month', receipt_date + delay) AS DATE) AS month, COALESCE(SUM(cash_received), 0) AS cash
  FROM cash_receipts, s WHERE receipt_date IS NOT NULL GROUP BY ALL),
e AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month, COALESCE(SUM(amount), 0) AS spent
  FROM operating_expenses WHERE expense_date IS NOT NULL GROUP BY ALL),
seen AS (SELECT month FROM cash UNION SELECT month FROM e),
months AS (SELECT CAST(UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM seen),
f AS (
  SELECT scenario, month, CAST(COALESCE(cash, 0) AS DECIMAL(18,2)) AS cash_received,
         CAST(round(COALESCE(spent, 0) * (100 + growth) / CAST(100 AS DECIMAL(5,2)), 2) AS DECIMAL(18,2)) AS operating_expenses
  FROM s CROSS JOIN months LEFT JOIN cash USING (scenario, month) LEFT JOIN e USING (month)),
c AS (
  SELECT *, cash_received - operating_expenses AS operating_cash_flow,
         SUM(cash_received - operating_expenses) OVER (PARTITION BY scenario ORDER BY month) AS running FROM f)
SELECT scenario, month, cash_received, operating_expenses, CAST(operating_cash_flow AS DECIMAL(18,2)) AS operating_cash_flow,
       CAST(running AS DECIMAL(18,2)) AS cumulative_operating_cash_flow,
       row_number() OVER (PARTITION BY scenario ORDER BY running, month) = 1 AS is_low_point
FROM c
