WITH one_ship AS (
  SELECT COUNT(*) FILTER (WHERE shipped_qty > ordered_qty) AS over,
         COUNT(*) FILTER (WHERE ship_date < order_date) AS early,
         COUNT(*) FILTER (WHERE shipped_qty < ordered_qty) AS partial,
         COUNT(*) FILTER (WHERE ship_date > promised_date) AS late,
         COUNT(*) AS order_rows,
         (SELECT COUNT(*) FROM stock_movements) AS movement_rows,
         (SELECT COUNT(*) FROM cycle_counts) AS count_rows
  FROM sku_orders),
ship AS (
SELECT 'shipped_not_over_ordered' AS check_name, CASE WHEN over = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(over AS BIGINT) AS records_affected, CAST(over AS VARCHAR) || ' order rows shipped more than ordered' AS details FROM one_ship
UNION ALL
SELECT 'ship_date_not_before_order' AS check_name, CASE WHEN early = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(early AS BIGINT) AS records_affected, CAST(early AS VARCHAR) || ' order rows shipped before the order date' AS details FROM one_ship
UNION ALL
SELECT 'partial_shipments' AS check_name, CASE WHEN CASE WHEN partial = 0 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN partial = 0 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(partial AS VARCHAR) || ' partially shipped order rows' AS details FROM one_ship
UNION ALL
SELECT 'delayed_shipments' AS check_name, CASE WHEN CASE WHEN late = 0 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN late = 0 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(late AS VARCHAR) || ' order rows shipped after the promise' AS details FROM one_ship
UNION ALL
SELECT 'minimum_order_volume' AS check_name, CASE WHEN CASE WHEN order_rows < 3000 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN order_rows < 3000 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(order_rows AS VARCHAR) || ' order rows; minimum 3000' AS details FROM one_ship
UNION ALL
SELECT 'minimum_transaction_volume' AS check_name, CASE WHEN CASE WHEN movement_rows < 8000 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN movement_rows < 8000 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(movement_rows AS VARCHAR) || ' movement rows; minimum 8000' AS details FROM one_ship
UNION ALL
SELECT 'minimum_cycle_count_volume' AS check_name, CASE WHEN CASE WHEN count_rows < 450 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN count_rows < 450 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(count_rows AS VARCHAR) || ' cycle-count rows; minimum 450' AS details FROM one_ship)
SELECT * FROM ship
