SELECT * FROM sku_orders
WHERE order_id IS NULL
   OR order_id NOT IN (SELECT order_id FROM sku_orders WHERE shipped_qty = 0 AND order_id IS NOT NULL)
