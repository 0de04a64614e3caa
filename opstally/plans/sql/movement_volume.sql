WITH vol AS (
  SELECT sku, location, COUNT(*) AS transaction_volume
  FROM stock_movements WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location)
SELECT sku, location, transaction_volume FROM vol
