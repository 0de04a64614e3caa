WITH e AS (
  SELECT *, CAST(units * unit_price AS DECIMAL(18,2)) AS revenue,
         CAST(units * unit_cost AS DECIMAL(18,2)) AS cogs,
         CAST(CAST(units * unit_price AS DECIMAL(18,2)) - CAST(units * unit_cost AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS gross_profit
  FROM sales_orders),
rec AS (
  SELECT order_id, CAST(COALESCE(SUM(cash_received), 0) AS DECIMAL(18,2)) AS total_collected
  FROM cash_receipts GROUP BY order_id)
, o AS (
  SELECT order_id, order_date, payment_terms_days,
         CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18,2)) AS original_order_value
  FROM e GROUP BY order_id, order_date, payment_terms_days),
a AS (
  SELECT o.order_id, o.order_date, o.original_order_value,
         CAST(COALESCE(r.total_collected, 0) AS DECIMAL(18,2)) AS total_collected,
         CAST(o.original_order_value - COALESCE(r.total_collected, 0) AS DECIMAL(18,2)) AS remaining_balance,
         DATE '2024-12-31' AS as_of_date,
         CAST(datediff('day', o.order_date, DATE '2024-12-31') AS INTEGER) AS age
  FROM o LEFT JOIN rec r USING (order_id))
SELECT order_id, order_date, original_order_value, total_collected, remaining_balance, as_of_date,
       age AS days_outstanding, CASE WHEN age BETWEEN 1 AND 30 THEN '1-30 Days Past Due'
              WHEN age BETWEEN 31 AND 60 THEN '31-60 Days Past Due'
              ELSE '61+ Days Past Due' END AS aging_bucket
FROM a WHERE remaining_balance > 0
