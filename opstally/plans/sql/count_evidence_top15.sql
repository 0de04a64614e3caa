WITH v AS (
  SELECT * FROM inventory_snapshot
  WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND location IS NOT NULL
    AND system_qty IS NOT NULL AND physical_qty IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku, location
      ORDER BY snapshot_date DESC, system_qty DESC, physical_qty DESC,
               unit_cost DESC NULLS LAST, zone DESC NULLS LAST) AS rn
    FROM v) WHERE rn = 1),
hist AS (
  SELECT sku, location, COUNT(*) AS snapshot_rows,
         SUM(abs(system_qty - physical_qty) * COALESCE(unit_cost, 0)) AS exposure_dec,
         CAST(COUNT(*) FILTER (WHERE system_qty <> physical_qty) AS BIGINT) AS events,
         CAST(SUM(abs(system_qty - physical_qty)) AS BIGINT) AS abs_sum,
         CAST(SUM(greatest(physical_qty, 1) - abs(system_qty - physical_qty)) AS BIGINT) AS acc_num,
         CAST(SUM(greatest(physical_qty, 1)) AS BIGINT) AS acc_den,
         MAX(zone) AS zone_max
  FROM v GROUP BY sku, location),
m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku ORDER BY unit_cost DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
    FROM product_master WHERE sku IS NOT NULL) WHERE rn = 1),
ch AS (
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
  FROM cycle_counts WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location),
vol AS (
  SELECT sku, location, COUNT(*) AS transaction_volume
  FROM stock_movements WHERE sku IS NOT NULL AND location IS NOT NULL GROUP BY sku, location),
recur AS (
  SELECT location, CAST(COUNT(*) FILTER (WHERE events >= 2) AS BIGINT) AS recurring_variance_pairs,
         CASE WHEN COUNT(*) FILTER (WHERE events >= 2) >= 2 THEN 'Y' ELSE 'N' END
           AS location_recurrence_flag
  FROM hist GROUP BY location),
zones AS (SELECT location, MAX(zone_max) AS zone FROM hist GROUP BY location),
cq0 AS (
  SELECT l.sku, m.product_name, m.category, l.location, z.zone,
         l.system_qty AS latest_system_qty, l.physical_qty AS latest_physical_qty,
         l.system_qty - l.physical_qty AS quantity_variance,
         abs(l.system_qty - l.physical_qty) AS absolute_quantity_variance,
         CAST(m.unit_cost AS DOUBLE) AS unit_cost,
         CAST(l.physical_qty * m.unit_cost AS DOUBLE) AS inventory_value,
         CAST(h.exposure_dec AS DOUBLE) AS exposure,
         h.events AS variance_event_count, h.events >= 2 AS recurring,
         COALESCE(ch.count_records, 0) AS count_records,
         COALESCE(ch.recount_count, 0) AS recount_count,
         COALESCE(CAST(ch.recount_count AS DOUBLE) / NULLIF(ch.completed_count, 0), 0.0) AS rate,
         COALESCE(vol.transaction_volume, 0) AS transaction_volume,
         COALESCE(r.location_recurrence_flag, 'N') AS location_recurrence_flag
  FROM latest l JOIN m USING (sku) JOIN hist h USING (sku, location)
  LEFT JOIN ch USING (sku, location) LEFT JOIN vol USING (sku, location)
  LEFT JOIN recur r USING (location) LEFT JOIN zones z USING (location)),
cmx AS (SELECT (SELECT CAST(MAX(exposure_dec) AS DOUBLE) FROM hist) AS max_exp,
               (SELECT MAX(transaction_volume) FROM vol) AS max_vol),
cq1 AS (
  SELECT cq0.*,
         CASE WHEN recurring AND absolute_quantity_variance >= 2 AND recount_count >= 3
                   AND location_recurrence_flag = 'Y' THEN 'Critical'
              WHEN recurring AND (recount_count >= 2 OR COALESCE(exposure >= 0.75 * max_exp, false))
                THEN 'High'
              WHEN recurring OR recount_count > 0 OR absolute_quantity_variance > 0 THEN 'Watch'
              ELSE 'Routine' END AS control_tier,
         least(100.0,
               COALESCE(45.0 * exposure / NULLIF(max_exp, 0), 0.0)
               + CASE WHEN recurring THEN 25.0 ELSE 0.0 END
               + 20.0 * least(rate / 0.5, 1.0)
               + COALESCE(10.0 * transaction_volume / NULLIF(max_vol, 0), 0.0)) AS score
  FROM cq0 CROSS JOIN cmx),
cq AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, sku, location) AS INTEGER) AS priority_rank,
         sku, product_name, category, location, zone, latest_system_qty, latest_physical_qty,
         quantity_variance, absolute_quantity_variance, round(unit_cost, 2) AS unit_cost,
         round(inventory_value, 2) AS inventory_value,
         round(exposure, 2) AS location_adjustment_exposure, variance_event_count,
         CASE WHEN recurring THEN 'Y' ELSE 'N' END AS recurring_variance, count_records, recount_count,
         round(rate * 100, 2) AS recount_rate, transaction_volume, location_recurrence_flag,
         control_tier,
         COALESCE(NULLIF(concat_ws('; ',
           CASE WHEN absolute_quantity_variance > 0 THEN 'count is off' END, CASE WHEN recurring THEN 'was off before' END,
           CASE WHEN recount_count > 0 THEN 'had recounts' END,
           CASE WHEN location_recurrence_flag = 'Y' THEN 'location often off' END,
           CASE WHEN control_tier = 'High' AND recount_count < 2 THEN 'top adjustment value' END), ''), 'counts agree')
           AS control_reason,
         CASE WHEN control_tier IN ('Critical', 'High') THEN 'Y' ELSE 'N' END AS count_action_flag,
         round(score, 2) AS priority_score,
         CASE control_tier WHEN 'Critical' THEN 'Weekly' WHEN 'High' THEN 'Biweekly'
              WHEN 'Watch' THEN 'Monthly' ELSE 'Quarterly' END AS recommended_count_frequency
  FROM cq1)
SELECT priority_rank, sku, location, control_tier, priority_score, location_adjustment_exposure,
       recount_rate, recommended_count_frequency
FROM cq ORDER BY priority_score DESC, priority_rank ASC LIMIT 15
