WITH f AS (
  SELECT counter_team, variance_qty,
         COALESCE(upper(trim(scheduled_flag, ' \t\n\r')) = 'Y', false) AS s,
         COALESCE(upper(trim(completed_flag, ' \t\n\r')) = 'Y', false) AS c,
         COALESCE(upper(trim(recount_flag, ' \t\n\r')) = 'Y', false) AS r
  FROM cycle_counts),
a AS (
  SELECT counter_team,
         CAST(COUNT(*) FILTER (WHERE s) AS BIGINT) AS scheduled_counts,
         CAST(COUNT(*) FILTER (WHERE s AND c) AS BIGINT) AS completed_counts,
         CAST(COUNT(*) FILTER (WHERE s AND c AND r) AS BIGINT) AS recounts,
         AVG(abs(variance_qty)) FILTER (WHERE s AND c) AS avg_abs_variance
  FROM f GROUP BY counter_team)
SELECT counter_team, scheduled_counts, completed_counts, recounts,
       COALESCE(100.0 * completed_counts / NULLIF(scheduled_counts, 0), 0.0) AS completion_pct,
       COALESCE(100.0 * recounts / NULLIF(completed_counts, 0), 0.0) AS recount_rate_pct,
       avg_abs_variance
FROM a
