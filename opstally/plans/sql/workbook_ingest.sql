SELECT 'finance--sales_orders' AS table_name, COUNT(*) AS row_count, 9 AS column_count FROM sales_orders
UNION ALL SELECT 'finance--cash_receipts', COUNT(*), 4 FROM cash_receipts
UNION ALL SELECT 'finance--operating_expenses', COUNT(*), 5 FROM operating_expenses
