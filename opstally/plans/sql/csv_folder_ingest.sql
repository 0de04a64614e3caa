SELECT 't_2024_sales' AS table_name, '2024 sales.csv' AS source_file, COUNT(*) AS row_count,
       9 AS column_count FROM sales_orders
UNION ALL SELECT 'cash_receipts_v2', 'cash-receipts (v2).csv', COUNT(*), 4 FROM cash_receipts
UNION ALL SELECT 'table', '---.csv', COUNT(*), 5 FROM operating_expenses
