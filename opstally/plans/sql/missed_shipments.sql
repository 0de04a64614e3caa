WITH stock AS (
  SELECT sku, snapshot_date AS day, SUM(physical_qty) AS stock_qty
  FROM (SELECT * FROM inventory_snapshot
        WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
          AND system_qty IS NOT NULL AND physical_qty IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, sku, location
                                   ORDER BY system_qty DESC, physical_qty DESC) = 1)
  GROUP BY ALL),
o AS (SELECT DISTINCT ON (order_id) * FROM sku_orders),
missed AS (
  SELECT *, CASE WHEN shipped_qty <= 0 THEN 'unshipped' WHEN shipped_qty < ordered_qty THEN 'partial'
                 WHEN ship_date IS NULL OR ship_date > promised_date THEN 'late' END AS miss
  FROM o WHERE ordered_qty > 0)
SELECT order_id, m.sku, customer_segment, promised_date, miss,
       CASE WHEN ship_date IS NULL THEN NULL WHEN ship_date > promised_date
            THEN datediff('day', promised_date, ship_date) ELSE 0 END AS days_late,
       CAST(stock_qty AS BIGINT) AS stock_qty,
       CASE WHEN stock_qty IS NULL THEN 'unknown' WHEN stock_qty < ordered_qty THEN 'stock' ELSE 'handling' END AS cause
FROM missed m ASOF LEFT JOIN stock s ON m.sku = s.sku AND m.promised_date >= s.day
WHERE miss IS NOT NULL
