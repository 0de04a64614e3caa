SELECT 'sales_orders' AS table_name, COUNT(*) AS row_count FROM sales_orders
UNION ALL SELECT 'cash_receipts', COUNT(*) FROM cash_receipts
UNION ALL SELECT 'operating_expenses', COUNT(*) FROM operating_expenses
