WITH f AS (
  SELECT COALESCE(scheduled_flag = 'Y', false) AS s, COALESCE(completed_flag = 'Y', false) AS c,
         COALESCE(recount_flag = 'Y', false) AS r
  FROM cycle_counts),
k AS (
  SELECT COUNT(*) FILTER (WHERE s) AS sc, COUNT(*) FILTER (WHERE s AND c) AS cc,
         COUNT(*) FILTER (WHERE s AND c AND r) AS rc
  FROM f)
SELECT 100.0 * cc / NULLIF(sc, 0) AS cycle_count_completion_pct,
       100.0 * rc / NULLIF(cc, 0) AS recount_rate_pct
FROM k
