WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue FROM sales_orders),
rec AS (
  SELECT order_id, CAST(COALESCE(SUM(cash_received), 0) AS DECIMAL(18,2)) AS total_collected
  FROM cash_receipts WHERE receipt_date <= DATE '2024-12-31' GROUP BY order_id),
o AS (
  SELECT order_id, order_date, payment_terms_days,
         CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS value
  FROM e WHERE order_date <= DATE '2024-12-31' GROUP BY order_id, order_date, payment_terms_days),
j AS (
  SELECT o.payment_terms_days,
         CAST(o.value - COALESCE(r.total_collected, 0) AS DECIMAL(18,2)) AS open,
         datediff('day', CAST(o.order_date + o.payment_terms_days AS DATE), DATE '2024-12-31') AS late
  FROM o LEFT JOIN rec r USING (order_id)),
a AS (
  SELECT payment_terms_days, COUNT(*) AS open_orders,
         CAST(COALESCE(SUM(open), 0) AS DECIMAL(18,2)) AS open_balance,
         CAST(COALESCE(SUM(open) FILTER (WHERE late > 0), 0) AS DECIMAL(18,2)) AS overdue_balance
  FROM j WHERE open > 0 GROUP BY payment_terms_days)
SELECT payment_terms_days, open_orders, open_balance, overdue_balance,
       round(100.0 * CAST(overdue_balance AS DOUBLE) / NULLIF(CAST(open_balance AS DOUBLE), 0), 2)
         AS overdue_share_pct
FROM a
