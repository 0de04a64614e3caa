WITH m AS (
  SELECT upper(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) AS movement_type, shift,
         datediff('day', transaction_date, CAST(posted_at AS DATE)) AS lag
  FROM stock_movements WHERE transaction_date IS NOT NULL AND posted_at IS NOT NULL),
a AS (
  SELECT movement_type, shift, COUNT(*) AS movements,
         CAST(COUNT(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_movements,
         AVG(lag) AS avg_lag_days, CAST(MAX(lag) AS INTEGER) AS max_lag_days
  FROM m GROUP BY movement_type, shift)
SELECT movement_type, shift, movements, late_movements,
       COALESCE(100.0 * late_movements / NULLIF(movements, 0), 0.0) AS late_share_pct,
       avg_lag_days, max_lag_days
FROM a
