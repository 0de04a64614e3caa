WITH m AS (
  SELECT * FROM product_master WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST,
                              supplier DESC NULLS LAST, category DESC NULLS LAST) = 1),
latest AS (
  SELECT * FROM stock_movements
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY posted_at DESC) = 1),
a AS (
  SELECT l.sku, m.category, m.supplier, l.location, l.zone, l.shift, abs(l.quantity) * m.unit_cost AS value
  FROM latest l JOIN m USING (sku)
  WHERE upper(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) = 'ADJUSTMENT' AND quantity IS NOT NULL),
d AS (
  SELECT unnest(['sku', 'category', 'supplier', 'location', 'zone', 'shift']) AS dimension,
         unnest([sku, category, supplier, location, zone, shift]) AS dimension_value, value
  FROM a)
SELECT dimension, dimension_value, COUNT(*) AS adjustment_count, CAST(SUM(value) AS DOUBLE) AS adjustment_value,
       COALESCE(100.0 * CAST(SUM(value) AS DOUBLE)
                / NULLIF((SELECT CAST(SUM(value) AS DOUBLE) FROM a), 0), 0.0) AS share_pct
FROM d GROUP BY dimension, dimension_value
