WITH a AS (
  SELECT CAST(date_trunc('month', expense_date) AS DATE) AS month, expense_category,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount
  FROM operating_expenses WHERE expense_date IS NOT NULL GROUP BY ALL)
SELECT month, expense_category, amount,
       100.0 * CAST(amount AS DOUBLE) / NULLIF(CAST(SUM(amount) OVER (PARTITION BY month) AS DOUBLE), 0) AS share_pct
FROM a
