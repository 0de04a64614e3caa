WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
    FROM product_master WHERE sku IS NOT NULL) WHERE rn = 1),
one AS (
  SELECT
    (SELECT COUNT(*) FROM (
       SELECT sku FROM inventory_snapshot UNION ALL SELECT sku FROM stock_movements
       UNION ALL SELECT sku FROM cycle_counts UNION ALL SELECT sku FROM sku_orders) f
     WHERE f.sku IS NULL OR f.sku NOT IN (SELECT sku FROM m)) AS orphans,
    (SELECT CAST(datediff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 AS INTEGER)
     FROM inventory_snapshot) AS period_days,
    (SELECT COUNT(*) FROM inventory_snapshot WHERE system_qty < 0 OR physical_qty < 0) AS negative,
    (SELECT COUNT(*) FROM inventory_snapshot s JOIN m USING (sku) WHERE s.unit_cost <> m.unit_cost)
      AS cost_diff,
    (SELECT COUNT(DISTINCT transaction_type) FROM stock_movements
     WHERE transaction_type IN ('RECEIPT', 'PICK', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT', 'RETURN'))
      AS types_seen),
src AS (
SELECT 'sku_reference_integrity' AS check_name, CASE WHEN orphans = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(orphans AS BIGINT) AS records_affected, CAST(orphans AS VARCHAR) || ' fact rows with a SKU missing from the master' AS details FROM one
UNION ALL
SELECT 'date_range_180_days' AS check_name, CASE WHEN CASE WHEN COALESCE(period_days <> 180, true) THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN COALESCE(period_days <> 180, true) THEN 1 ELSE 0 END AS BIGINT) AS records_affected, 'snapshot period of ' || COALESCE(CAST(period_days AS VARCHAR), 'no') || ' days; expected 180' AS details FROM one
UNION ALL
SELECT 'non_negative_inventory' AS check_name, CASE WHEN negative = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(negative AS BIGINT) AS records_affected, CAST(negative AS VARCHAR) || ' snapshot rows with a negative quantity' AS details FROM one
UNION ALL
SELECT 'snapshot_cost_matches_master' AS check_name, CASE WHEN cost_diff = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(cost_diff AS BIGINT) AS records_affected, CAST(cost_diff AS VARCHAR) || ' snapshot rows priced unlike the master' AS details FROM one
UNION ALL
SELECT 'required_transaction_types' AS check_name, CASE WHEN CASE WHEN types_seen < 6 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN types_seen < 6 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(types_seen AS VARCHAR) || ' of 6 movement types present' AS details FROM one)
SELECT * FROM src
