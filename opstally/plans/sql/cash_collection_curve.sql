WITH orders AS (
  SELECT DISTINCT ON (order_id) order_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         units * unit_price AS revenue
  FROM sales_orders),
booked AS (
  SELECT order_month, CAST(SUM(revenue) AS DECIMAL(18,2)) AS booked_revenue FROM orders GROUP BY order_month),
paid AS (
  SELECT DISTINCT ON (receipt_id) receipt_id, order_id, receipt_date, cash_received
  FROM cash_receipts WHERE cash_received IS NOT NULL),
cells AS (
  SELECT order_month, CAST(12 * (year(receipt_date) - year(order_month)) + month(receipt_date) - month(order_month)
                           AS INTEGER) AS months_after_order, cash_received
  FROM paid JOIN orders USING (order_id)
  UNION ALL SELECT order_month, 0, 0 FROM booked),
curve AS (
  SELECT order_month, months_after_order, CAST(SUM(cash_received) AS DECIMAL(18,2)) AS cash_received
  FROM cells GROUP BY ALL),
summed AS (
  SELECT *, CAST(SUM(cash_received) OVER (PARTITION BY order_month ORDER BY months_after_order) AS DECIMAL(18,2))
              AS cumulative_cash_received
  FROM curve)
SELECT order_month, months_after_order, booked_revenue, cash_received, cumulative_cash_received,
       100.0 * CAST(cumulative_cash_received AS DOUBLE) / NULLIF(CAST(booked_revenue AS DOUBLE), 0) AS collected_pct
FROM summed JOIN booked USING (order_month)
