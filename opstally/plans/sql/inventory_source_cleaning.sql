SELECT 'inventory_snapshot' AS source_table, (SELECT COUNT(*) FROM inventory_snapshot) AS read_rows,
       (SELECT COUNT(*) FROM inventory_snapshot) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE faulty) AS rejected_rows,
       COUNT(*) FILTER (WHERE NOT faulty) AS clean_rows
FROM (SELECT COALESCE(system_qty < 0 OR physical_qty < 0 OR physical_qty IS NULL, false) OR sku IS NULL OR sku NOT IN (SELECT sku FROM product_master) AS faulty
      FROM inventory_snapshot QUALIFY row_number() OVER (PARTITION BY snapshot_date, sku, location ORDER BY physical_qty IS NULL, system_qty DESC NULLS LAST, physical_qty DESC NULLS LAST) = 1)
UNION ALL
SELECT 'product_master' AS source_table, (SELECT COUNT(*) FROM product_master) AS read_rows,
       (SELECT COUNT(*) FROM product_master) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE faulty) AS rejected_rows,
       COUNT(*) FILTER (WHERE NOT faulty) AS clean_rows
FROM (SELECT COALESCE(false, false) OR sku IS NULL OR sku NOT IN (SELECT sku FROM product_master) AS faulty
      FROM product_master QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) = 1)
UNION ALL
SELECT 'stock_movements' AS source_table, (SELECT COUNT(*) FROM stock_movements) AS read_rows,
       (SELECT COUNT(*) FROM stock_movements) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE faulty) AS rejected_rows,
       COUNT(*) FILTER (WHERE NOT faulty) AS clean_rows
FROM (SELECT COALESCE(quantity IS NULL OR upper(trim(transaction_type)) NOT IN ('RECEIPT', 'PICK', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT', 'RETURN'), false) OR sku IS NULL OR sku NOT IN (SELECT sku FROM product_master) AS faulty
      FROM stock_movements QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY posted_at DESC) = 1)
UNION ALL
SELECT 'sku_orders' AS source_table, (SELECT COUNT(*) FROM sku_orders) AS read_rows,
       (SELECT COUNT(*) FROM sku_orders) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE faulty) AS rejected_rows,
       COUNT(*) FILTER (WHERE NOT faulty) AS clean_rows
FROM (SELECT COALESCE(shipped_qty > ordered_qty OR ship_date < order_date, false) OR sku IS NULL OR sku NOT IN (SELECT sku FROM product_master) AS faulty
      FROM sku_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date) = 1)
UNION ALL
SELECT 'cycle_counts' AS source_table, (SELECT COUNT(*) FROM cycle_counts) AS read_rows,
       (SELECT COUNT(*) FROM cycle_counts) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE faulty) AS rejected_rows,
       COUNT(*) FILTER (WHERE NOT faulty) AS clean_rows
FROM (SELECT COALESCE(false, false) OR sku IS NULL OR sku NOT IN (SELECT sku FROM product_master) AS faulty
      FROM cycle_counts QUALIFY row_number() OVER (PARTITION BY count_id ORDER BY count_date) = 1)
