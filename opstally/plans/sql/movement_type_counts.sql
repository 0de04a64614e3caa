SELECT transaction_type, COUNT(*) AS movement_count FROM stock_movements GROUP BY transaction_type
