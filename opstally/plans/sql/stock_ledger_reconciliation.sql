WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
span AS (
  SELECT sku, location, MIN(snapshot_date) AS opening_date, MAX(snapshot_date) AS closing_date
  FROM v GROUP BY sku, location HAVING MIN(snapshot_date) < MAX(snapshot_date)),
stock AS (
  SELECT s.*, MAX(v.system_qty) FILTER (WHERE snapshot_date = opening_date) AS opening_qty,
         MAX(v.system_qty) FILTER (WHERE snapshot_date = closing_date) AS closing_qty
  FROM span s JOIN v USING (sku, location) GROUP BY ALL),
moves AS (
  SELECT *, upper(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) AS kind
  FROM stock_movements
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY posted_at DESC) = 1)
SELECT s.sku, s.location, opening_date, closing_date, opening_qty, closing_qty, n.net_movement_qty,
       CAST(closing_qty - opening_qty - n.net_movement_qty AS BIGINT) AS unexplained_qty
FROM stock s CROSS JOIN LATERAL (
  SELECT CAST(COALESCE(SUM(CASE WHEN kind IN ('RECEIPT', 'TRANSFER_IN', 'RETURN', 'ADJUSTMENT') THEN quantity
                                WHEN kind IN ('PICK', 'TRANSFER_OUT') THEN -quantity END), 0) AS BIGINT)
           AS net_movement_qty
  FROM moves m
  WHERE m.sku = s.sku AND m.location = s.location
    AND m.transaction_date > s.opening_date AND m.transaction_date <= s.closing_date) n
