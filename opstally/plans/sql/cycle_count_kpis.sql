WITH f AS (
  SELECT COALESCE(upper(trim(scheduled_flag, ' 	

')) = 'Y', false) AS s,
         COALESCE(upper(trim(completed_flag, ' 	

')) = 'Y', false) AS c,
         COALESCE(upper(trim(recount_flag, ' 	

')) = 'Y', false) AS r
  FROM cycle_counts)
, k AS (
  SELECT CAST(COUNT(*) FILTER (WHERE s) AS BIGINT) AS scheduled_counts,
         CAST(COUNT(*) FILTER (WHERE s AND c) AS BIGINT) AS completed_counts,
         CAST(COUNT(*) FILTER (WHERE s AND c AND r) AS BIGINT) AS recounts
  FROM f)
SELECT scheduled_counts, completed_counts, recounts,
       COALESCE(100.0 * completed_counts / NULLIF(scheduled_counts, 0), 0.0) AS cycle_count_completion_pct,
       COALESCE(100.0 * recounts / NULLIF(completed_counts, 0), 0.0) AS recount_rate_pct
FROM k
