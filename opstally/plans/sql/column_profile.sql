SELECT 1 AS position, 'transaction_id' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS null_count, COUNT(DISTINCT transaction_id) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 2 AS position, 'transaction_date' AS column_name, 'date' AS data_type, COUNT(*) FILTER (WHERE transaction_date IS NULL) AS null_count, COUNT(DISTINCT transaction_date) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 3 AS position, 'sku' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE sku IS NULL) AS null_count, COUNT(DISTINCT sku) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 4 AS position, 'location' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE location IS NULL) AS null_count, COUNT(DISTINCT location) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 5 AS position, 'zone' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE zone IS NULL) AS null_count, COUNT(DISTINCT zone) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 6 AS position, 'transaction_type' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE transaction_type IS NULL) AS null_count, COUNT(DISTINCT transaction_type) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 7 AS position, 'quantity' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE quantity IS NULL) AS null_count, COUNT(DISTINCT quantity) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 8 AS position, 'shift' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE shift IS NULL) AS null_count, COUNT(DISTINCT shift) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 9 AS position, 'reference_id' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE reference_id IS NULL) AS null_count, COUNT(DISTINCT reference_id) AS distinct_count, false AS is_key FROM stock_movements
UNION ALL SELECT 10 AS position, 'posted_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE posted_at IS NULL) AS null_count, COUNT(DISTINCT posted_at) AS distinct_count, false AS is_key FROM stock_movements
