WITH k AS (
  SELECT CAST(COUNT(*) FILTER (WHERE shipped_qty > 0) AS BIGINT) AS shipped_orders,
         CAST(COUNT(*) FILTER (WHERE shipped_qty > 0 AND ship_date <= promised_date) AS BIGINT)
           AS on_time_orders
  FROM sku_orders)
SELECT shipped_orders, on_time_orders,
       COALESCE(100.0 * on_time_orders / NULLIF(shipped_orders, 0), 0.0) AS on_time_shipment_rate_pct
FROM k
