WITH ch AS (
  SELECT sku, location,
    CAST(COUNT(*) FILTER (WHERE upper(trim(scheduled_flag, ' 	

')) = 'Y') AS BIGINT) AS count_records,
    CAST(COUNT(*) FILTER (WHERE upper(trim(scheduled_flag, ' 	

')) = 'Y'
                            AND upper(trim(completed_flag, ' 	

')) = 'Y') AS BIGINT) AS completed_count,
    CAST(COUNT(*) FILTER (WHERE upper(trim(scheduled_flag, ' 	

')) = 'Y'
                            AND upper(trim(completed_flag, ' 	

')) = 'Y'
                            AND upper(trim(recount_flag, ' 	

')) = 'Y') AS BIGINT) AS recount_count
  FROM cycle_counts WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location)
SELECT sku, location, count_records, completed_count, recount_count,
       COALESCE(CAST(recount_count AS DOUBLE) / NULLIF(completed_count, 0), 0.0) AS recount_rate
FROM ch
