WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL)
SELECT COALESCE(100.0 * CAST(SUM(greatest(physical_qty, 1) - abs(system_qty - physical_qty)) AS DOUBLE)
                / NULLIF(CAST(SUM(greatest(physical_qty, 1)) AS DOUBLE), 0), 0.0) AS inventory_accuracy_pct,
       COALESCE(CAST(SUM(abs(system_qty - physical_qty) * COALESCE(unit_cost, 0)) AS DOUBLE), 0.0)
         AS adjustment_value,
       COUNT(*) AS snapshot_rows
FROM v
