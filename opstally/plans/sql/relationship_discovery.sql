WITH tl AS (SELECT * FROM (VALUES
    ('product_master', 0),
    ('inventory_snapshot', 1),
    ('stock_movements', 2),
    ('sku_orders', 3),
    ('cycle_counts', 4),
    ('sales_orders', 5),
    ('cash_receipts', 6),
    ('operating_expenses', 7)) AS x(tbl, ti)),
cols AS (
  SELECT c.table_name AS tbl, tl.ti, c.column_name AS col, c.ordinal_position AS ci
  FROM information_schema.columns c JOIN tl ON tl.tbl = c.table_name),
pairs AS (
  SELECT s.tbl AS source_table, s.col AS source_column, t.tbl AS target_table, t.col AS target_column,
         CASE WHEN s.col = t.col THEN 'same column name'
              WHEN s.col LIKE '%\_id' ESCAPE '\' AND t.col = 'id' THEN 'child key to primary key'
              WHEN s.col = 'id' AND t.col LIKE '%\_id' ESCAPE '\' THEN 'primary key to child key' END AS reason,
         s.ti AS sti, t.ti AS tti, s.ci AS sci, t.ci AS tci
  FROM cols s JOIN cols t ON s.ti < t.ti),
prop AS (
  SELECT CAST(row_number() OVER (ORDER BY sti, tti, sci, tci) AS INTEGER) AS proposal_order,
         source_table, source_column, target_table, target_column, reason
  FROM pairs WHERE reason IS NOT NULL),
lv AS (
  SELECT 'product_master' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM product_master) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'inventory_snapshot' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM inventory_snapshot) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'stock_movements' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stock_movements) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'sku_orders' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sku_orders) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'cycle_counts' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM cycle_counts) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'sales_orders' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_orders) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'cash_receipts' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM cash_receipts) ON COLUMNS(*) INTO NAME col VALUE value)
  UNION ALL SELECT 'operating_expenses' AS tbl, col, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM operating_expenses) ON COLUMNS(*) INTO NAME col VALUE value)),
vc AS (SELECT tbl, col, value, COUNT(*) AS cnt FROM lv GROUP BY tbl, col, value),
cs AS (SELECT tbl, col, COUNT(*) AS d, MAX(cnt) AS mx FROM vc GROUP BY tbl, col),
mt AS (
  SELECT p.proposal_order, COUNT(*) AS matched, SUM(s.cnt * t.cnt) AS join_rows
  FROM prop p JOIN vc s ON s.tbl = p.source_table AND s.col = p.source_column
  JOIN vc t ON t.tbl = p.target_table AND t.col = p.target_column AND t.value = s.value
  GROUP BY p.proposal_order),
rel AS (
  SELECT p.proposal_order, p.source_table, p.source_column, p.target_table, p.target_column, p.reason,
         CAST(COALESCE(ss.d, 0) AS BIGINT) AS source_distinct,
         CAST(COALESCE(ts.d, 0) AS BIGINT) AS target_distinct,
         CAST(COALESCE(mt.matched, 0) AS BIGINT) AS matched_distinct,
         COALESCE(CAST(mt.matched AS DOUBLE) / NULLIF(ss.d, 0), 0.0) AS containment,
         COALESCE(ts.mx <= 1, true) AS target_unique,
         CAST(COALESCE(mt.join_rows, 0) AS BIGINT) AS join_rows
  FROM prop p
  LEFT JOIN cs ss ON ss.tbl = p.source_table AND ss.col = p.source_column
  LEFT JOIN cs ts ON ts.tbl = p.target_table AND ts.col = p.target_column
  LEFT JOIN mt USING (proposal_order))
SELECT * FROM rel
