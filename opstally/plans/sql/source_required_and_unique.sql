WITH ru0 AS (
SELECT 'inventory_snapshot required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE snapshot_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE zone IS NULL OR regexp_replace(zone, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE system_qty IS NULL) + COUNT(*) FILTER (WHERE physical_qty IS NULL) + COUNT(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT snapshot_date, sku, location FROM inventory_snapshot)) AS BIGINT)
               AS duplicate_keys
      FROM inventory_snapshot)
UNION ALL
SELECT 'product_master required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE product_name IS NULL OR regexp_replace(product_name, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE category IS NULL OR regexp_replace(category, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE supplier IS NULL OR regexp_replace(supplier, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE unit_cost IS NULL) + COUNT(*) FILTER (WHERE lead_time_days IS NULL) + COUNT(*) FILTER (WHERE reorder_point IS NULL) + COUNT(*) FILTER (WHERE safety_stock IS NULL) + COUNT(*) FILTER (WHERE annual_demand_estimate IS NULL) + COUNT(*) FILTER (WHERE active_flag IS NULL OR regexp_replace(active_flag, '\s', '', 'g') = '') AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT sku FROM product_master)) AS BIGINT)
               AS duplicate_keys
      FROM product_master)
UNION ALL
SELECT 'stock_movements required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL OR regexp_replace(transaction_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE transaction_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE zone IS NULL OR regexp_replace(zone, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE transaction_type IS NULL OR regexp_replace(transaction_type, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE quantity IS NULL) + COUNT(*) FILTER (WHERE shift IS NULL OR regexp_replace(shift, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE reference_id IS NULL OR regexp_replace(reference_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE posted_at IS NULL) AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT transaction_id FROM stock_movements)) AS BIGINT)
               AS duplicate_keys
      FROM stock_movements)
UNION ALL
SELECT 'sku_orders required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR regexp_replace(order_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE order_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE ordered_qty IS NULL) + COUNT(*) FILTER (WHERE shipped_qty IS NULL) + COUNT(*) FILTER (WHERE promised_date IS NULL) + COUNT(*) FILTER (WHERE ship_date IS NULL) + COUNT(*) FILTER (WHERE customer_segment IS NULL OR regexp_replace(customer_segment, '\s', '', 'g') = '') AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM sku_orders)) AS BIGINT)
               AS duplicate_keys
      FROM sku_orders)
UNION ALL
SELECT 'cycle_counts required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE count_id IS NULL OR regexp_replace(count_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE count_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE zone IS NULL OR regexp_replace(zone, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE scheduled_flag IS NULL OR regexp_replace(scheduled_flag, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE completed_flag IS NULL OR regexp_replace(completed_flag, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE recount_flag IS NULL OR regexp_replace(recount_flag, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE variance_qty IS NULL) + COUNT(*) FILTER (WHERE counter_team IS NULL OR regexp_replace(counter_team, '\s', '', 'g') = '') AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT count_id FROM cycle_counts)) AS BIGINT)
               AS duplicate_keys
      FROM cycle_counts)),
ru AS (
  SELECT check_name, CASE WHEN blank_cells + duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         blank_cells + duplicate_keys AS records_affected, blank_cells, duplicate_keys,
         CAST(blank_cells AS VARCHAR) || ' blank cells; ' || CAST(duplicate_keys AS VARCHAR)
           || ' repeated keys on ' || CASE check_name
             WHEN 'inventory_snapshot required fields and duplicates' THEN 'snapshot_date, sku, location'
             WHEN 'product_master required fields and duplicates' THEN 'sku'
             WHEN 'stock_movements required fields and duplicates' THEN 'transaction_id'
             WHEN 'sku_orders required fields and duplicates' THEN 'order_id'
             ELSE 'count_id' END AS details
  FROM ru0)
SELECT * FROM ru
