WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, location
      ORDER BY snapshot_date DESC, system_qty DESC, physical_qty DESC,
               unit_cost DESC NULLS LAST, zone DESC NULLS LAST) AS rn
    FROM v) WHERE rn = 1)
SELECT sku, location, snapshot_date AS latest_snapshot_date, system_qty AS latest_system_qty,
       physical_qty AS latest_physical_qty, system_qty - physical_qty AS quantity_variance,
       abs(system_qty - physical_qty) AS absolute_quantity_variance
FROM latest
