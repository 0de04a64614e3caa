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
period AS (
  SELECT CAST(datediff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 AS INTEGER) AS period_days
  FROM inventory_snapshot),
demand AS (
  SELECT sku, CAST(COALESCE(SUM(ordered_qty), 0) AS BIGINT) AS total_ordered_qty,
         (SELECT period_days FROM period) AS period_days,
         CAST(COALESCE(SUM(ordered_qty), 0) AS DOUBLE) / (SELECT period_days FROM period)
           AS average_daily_demand
  FROM sku_orders WHERE sku IS NOT NULL GROUP BY sku),
pos AS (
  SELECT l.sku, COUNT(*) AS pair_count,
         CAST(SUM(l.system_qty) AS BIGINT) AS total_system_qty,
         CAST(SUM(l.physical_qty) AS BIGINT) AS total_physical_qty,
         CAST(SUM(l.system_qty - l.physical_qty) AS BIGINT) AS total_quantity_variance,
         CAST(SUM(abs(l.system_qty - l.physical_qty)) AS BIGINT) AS total_absolute_quantity_variance,
         CAST(SUM(h.exposure_dec) AS DOUBLE) AS adjustment_exposure
  FROM latest l JOIN hist h USING (sku, location) GROUP BY l.sku),
sp AS (
  SELECT p.sku, p.pair_count, p.total_system_qty, p.total_physical_qty, p.total_quantity_variance,
         p.total_absolute_quantity_variance, p.adjustment_exposure,
         CAST(m.unit_cost AS DOUBLE) AS unit_cost,
         CAST(p.total_physical_qty * m.unit_cost AS DOUBLE) AS inventory_value,
         COALESCE(d.average_daily_demand, 0.0) AS average_daily_demand,
         CASE WHEN COALESCE(d.average_daily_demand, 0.0) > 0
              THEN p.total_physical_qty / d.average_daily_demand ELSE 0.0 END AS days_of_supply,
         m.product_name, m.category, m.supplier, m.lead_time_days, m.reorder_point, m.safety_stock
  FROM pos p JOIN m USING (sku) LEFT JOIN demand d USING (sku)),
t AS (
  SELECT quantile_cont(inventory_value, 0.75) AS p_value,
         quantile_cont(adjustment_exposure, 0.75) AS p_exp,
         quantile_cont(unit_cost, 0.75) AS p_cost
  FROM sp),
q AS (
  SELECT sp.*,
         COALESCE(inventory_value >= p_value OR adjustment_exposure >= p_exp
                  OR unit_cost >= p_cost, false) AS material,
         COALESCE(total_physical_qty <= reorder_point, false) AS rt,
         COALESCE(total_physical_qty <= safety_stock, false) AS st,
         COALESCE(days_of_supply <= lead_time_days, false) AS lt
  FROM sp CROSS JOIN t),
mx AS (SELECT MAX(adjustment_exposure) AS max_exp, MAX(inventory_value) AS max_val FROM sp),
lc AS (SELECT COUNT(DISTINCT location) AS location_count FROM latest),
tiered AS (
  SELECT q.*, lc.location_count,
         CASE WHEN total_physical_qty = 0 OR COALESCE(days_of_supply <= 0.25 * lead_time_days, false)
                THEN 'critical_empty'
              WHEN st AND lt AND material THEN 'critical_material'
              WHEN rt AND lt THEN 'high'
              WHEN rt OR lt OR (material AND adjustment_exposure > 0) THEN 'watch'
              ELSE 'routine' END AS rule,
         least(100.0,
               COALESCE(45.0 * adjustment_exposure / NULLIF(max_exp, 0), 0.0)
               + CASE WHEN rt OR lt THEN 35.0 ELSE 0.0 END
               + COALESCE(20.0 * inventory_value / NULLIF(max_val, 0), 0.0)) AS score
  FROM q CROSS JOIN mx CROSS JOIN lc),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC, sku) AS INTEGER) AS priority_rank,
         CASE WHEN rule LIKE 'critical%' THEN 'Critical' WHEN rule = 'high' THEN 'High'
              WHEN rule = 'watch' THEN 'Watch' ELSE 'Routine' END AS replenishment_tier,
         COALESCE(NULLIF(concat_ws('; ',
           CASE WHEN total_physical_qty = 0 THEN 'out of stock' END, CASE WHEN st THEN 'safety stock reached' END,
           CASE WHEN rt THEN 'reorder point reached' END, CASE WHEN lt THEN 'supply ends within lead time' END,
           CASE WHEN material AND adjustment_exposure > 0 THEN 'costly count differences' END), ''), 'well stocked')
           AS replenishment_reason
  FROM tiered),
rq AS (
SELECT priority_rank, sku, product_name, category, supplier, location_count,
       total_system_qty, total_physical_qty, total_quantity_variance,
       total_absolute_quantity_variance, round(unit_cost, 2) AS unit_cost,
       round(inventory_value, 2) AS inventory_value,
       round(adjustment_exposure, 2) AS adjustment_exposure,
       round(average_daily_demand, 2) AS average_daily_demand,
       round(days_of_supply, 2) AS days_of_supply, reorder_point, safety_stock, lead_time_days,
       CASE WHEN rt THEN 'Y' ELSE 'N' END AS reorder_point_trigger, CASE WHEN st THEN 'Y' ELSE 'N' END AS safety_stock_trigger,
       CASE WHEN lt THEN 'Y' ELSE 'N' END AS lead_time_trigger, CASE WHEN material THEN 'Y' ELSE 'N' END AS materiality_flag,
       replenishment_tier, replenishment_reason,
       CASE WHEN replenishment_tier IN ('Critical', 'High') THEN 'Y' ELSE 'N' END AS action_flag,
       round(score, 2) AS priority_score
FROM ranked),
so AS (
SELECT priority_rank, sku, product_name, category, supplier, total_physical_qty,
       average_daily_demand, days_of_supply, reorder_point, safety_stock, lead_time_days,
       materiality_flag, replenishment_tier, replenishment_reason, action_flag,
       'Too few units left in the last snapshot to last until a new delivery'
         AS stockout_risk_reason,
       'Order now, or bring an open order forward' AS recommended_action
FROM rq WHERE action_flag = 'Y'),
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
  FROM cq1),
f AS (
  SELECT COALESCE(upper(trim(scheduled_flag, ' 	

')) = 'Y', false) AS s,
         COALESCE(upper(trim(completed_flag, ' 	

')) = 'Y', false) AS c,
         COALESCE(upper(trim(recount_flag, ' 	

')) = 'Y', false) AS r
  FROM cycle_counts),
kv AS (
  SELECT
    (SELECT COALESCE(100.0 * CAST(SUM(greatest(physical_qty, 1) - abs(system_qty - physical_qty)) AS DOUBLE)
              / NULLIF(CAST(SUM(greatest(physical_qty, 1)) AS DOUBLE), 0), 0.0) FROM v) AS inventory_accuracy_pct,
    (SELECT COALESCE(SUM(adjustment_exposure), 0.0) FROM sp) AS adjustment_value,
    (SELECT COALESCE(100.0 * COUNT(*) FILTER (WHERE breach) / NULLIF(COUNT(*), 0), 0.0) FROM (
       SELECT v.physical_qty <= m.reorder_point
              OR COALESCE(CAST(v.physical_qty AS DOUBLE) / NULLIF(d.average_daily_demand, 0), 0.0)
                 <= m.lead_time_days AS breach
       FROM v JOIN m USING (sku) LEFT JOIN demand d USING (sku))) AS hist_rate,
    (SELECT COUNT(*) FROM rq) AS rq_n, (SELECT COUNT(*) FROM cq) AS cq_n,
    (SELECT COALESCE(SUM(inventory_value), 0.0) FROM rq) AS rq_val,
    (SELECT COUNT(*) FROM rq WHERE replenishment_tier = 'Critical') AS r_c,
    (SELECT COUNT(*) FROM rq WHERE replenishment_tier = 'High') AS r_h,
    (SELECT COUNT(*) FROM rq WHERE replenishment_tier = 'Watch') AS r_w,
    (SELECT COUNT(*) FROM rq WHERE replenishment_tier = 'Routine') AS r_r,
    (SELECT COUNT(*) FROM cq WHERE control_tier = 'Critical') AS c_c,
    (SELECT COUNT(*) FROM cq WHERE control_tier = 'High') AS c_h,
    (SELECT COUNT(*) FROM cq WHERE control_tier = 'Watch') AS c_w,
    (SELECT COUNT(*) FROM cq WHERE control_tier = 'Routine') AS c_r,
    (SELECT p_value FROM t) AS p_value, (SELECT p_exp FROM t) AS p_exp,
    (SELECT COALESCE(100.0 * COUNT(*) FILTER (WHERE s AND c) / NULLIF(COUNT(*) FILTER (WHERE s), 0), 0.0) FROM f)
      AS completion,
    (SELECT COALESCE(100.0 * COUNT(*) FILTER (WHERE s AND c AND r) / NULLIF(COUNT(*) FILTER (WHERE s AND c), 0), 0.0)
     FROM f) AS recount_rate,
    (SELECT COALESCE(100.0 * COUNT(*) FILTER (WHERE shipped_qty > 0 AND ship_date <= promised_date)
              / NULLIF(COUNT(*) FILTER (WHERE shipped_qty > 0), 0), 0.0) FROM sku_orders) AS on_time),
kpi AS (
SELECT 0 AS k, 'inventory_accuracy_pct' AS metric_name, round(CAST(inventory_accuracy_pct AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, '100 less the units miscounted per 100 units on record' AS calculation_note FROM kv
UNION ALL SELECT 1 AS k, 'adjustment_value' AS metric_name, round(CAST(adjustment_value AS DOUBLE), 2) AS metric_value, 'currency' AS metric_unit, 'every count difference since the first snapshot, at cost' AS calculation_note FROM kv
UNION ALL SELECT 2 AS k, 'historical_stockout_observation_rate_pct' AS metric_name, round(CAST(hist_rate AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'snapshot rows that would have triggered a reorder' AS calculation_note FROM kv
UNION ALL SELECT 3 AS k, 'replenishment_sku_count' AS metric_name, round(CAST(rq_n AS DOUBLE), 2) AS metric_value, 'SKUs' AS metric_unit, 'rows in replenishment_queue' AS calculation_note FROM kv
UNION ALL SELECT 4 AS k, 'count_priority_sku_location_count' AS metric_name, round(CAST(cq_n AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'rows in cycle_count_queue' AS calculation_note FROM kv
UNION ALL SELECT 5 AS k, 'replenishment_critical_count' AS metric_name, round(CAST(r_c AS DOUBLE), 2) AS metric_value, 'SKUs' AS metric_unit, 'rows of replenishment_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 6 AS k, 'replenishment_high_count' AS metric_name, round(CAST(r_h AS DOUBLE), 2) AS metric_value, 'SKUs' AS metric_unit, 'rows of replenishment_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 7 AS k, 'replenishment_watch_count' AS metric_name, round(CAST(r_w AS DOUBLE), 2) AS metric_value, 'SKUs' AS metric_unit, 'rows of replenishment_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 8 AS k, 'replenishment_routine_count' AS metric_name, round(CAST(r_r AS DOUBLE), 2) AS metric_value, 'SKUs' AS metric_unit, 'rows of replenishment_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 9 AS k, 'replenishment_critical_high_rate_pct' AS metric_name, round(CAST(COALESCE(100.0 * (r_c + r_h) / NULLIF(rq_n, 0), 0.0) AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'share of replenishment_queue with action_flag Y' AS calculation_note FROM kv
UNION ALL SELECT 10 AS k, 'count_priority_critical_count' AS metric_name, round(CAST(c_c AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'rows of cycle_count_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 11 AS k, 'count_priority_high_count' AS metric_name, round(CAST(c_h AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'rows of cycle_count_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 12 AS k, 'count_priority_watch_count' AS metric_name, round(CAST(c_w AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'rows of cycle_count_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 13 AS k, 'count_priority_routine_count' AS metric_name, round(CAST(c_r AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'rows of cycle_count_queue in this tier' AS calculation_note FROM kv
UNION ALL SELECT 14 AS k, 'count_priority_critical_high_rate_pct' AS metric_name, round(CAST(COALESCE(100.0 * (c_c + c_h) / NULLIF(cq_n, 0), 0.0) AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'share of cycle_count_queue in its two upper tiers' AS calculation_note FROM kv
UNION ALL SELECT 15 AS k, 'materiality_p75_inventory_value' AS metric_name, round(CAST(p_value AS DOUBLE), 2) AS metric_value, 'currency' AS metric_unit, 'a SKU worth this much or more is material' AS calculation_note FROM kv
UNION ALL SELECT 16 AS k, 'materiality_p75_adjustment_exposure' AS metric_name, round(CAST(p_exp AS DOUBLE), 2) AS metric_value, 'currency' AS metric_unit, 'a SKU with this much exposure or more is material' AS calculation_note FROM kv
UNION ALL SELECT 17 AS k, 'cycle_count_completion_pct' AS metric_name, round(CAST(completion AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'scheduled_flag Y: how many also have completed_flag Y' AS calculation_note FROM kv
UNION ALL SELECT 18 AS k, 'recount_rate_pct' AS metric_name, round(CAST(recount_rate AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'completed_flag Y: how many also have recount_flag Y' AS calculation_note FROM kv
UNION ALL SELECT 19 AS k, 'on_time_shipment_rate_pct' AS metric_name, round(CAST(on_time AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'ship_date no later than promised_date, unshipped left out' AS calculation_note FROM kv
UNION ALL SELECT 20 AS k, 'inventory_value' AS metric_name, round(CAST(rq_val AS DOUBLE), 2) AS metric_value, 'currency' AS metric_unit, 'what the last count of every bin is worth' AS calculation_note FROM kv
UNION ALL SELECT 21 AS k, 'replenishment_decision_grain' AS metric_name, round(CAST(rq_n AS DOUBLE), 2) AS metric_value, 'records' AS metric_unit, 'stock of a SKU is added up before it gets a tier' AS calculation_note FROM kv
UNION ALL SELECT 22 AS k, 'cycle_count_decision_grain' AS metric_name, round(CAST(cq_n AS DOUBLE), 2) AS metric_value, 'records' AS metric_unit, 'each bin of a SKU gets a tier of its own' AS calculation_note FROM kv
UNION ALL SELECT 23 AS k, 'current_replenishment_queue_statement' AS metric_name, round(CAST(r_c + r_h AS DOUBLE), 2) AS metric_value, 'SKUs' AS metric_unit, 'SKUs to reorder today' AS calculation_note FROM kv
UNION ALL SELECT 24 AS k, 'weekly_count_priority_statement' AS metric_name, round(CAST(c_c AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'bins due every week' AS calculation_note FROM kv
UNION ALL SELECT 25 AS k, 'biweekly_count_priority_statement' AS metric_name, round(CAST(c_h AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'bins due every second week' AS calculation_note FROM kv
UNION ALL SELECT 26 AS k, 'monthly_count_priority_statement' AS metric_name, round(CAST(c_w AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'bins due every month' AS calculation_note FROM kv
UNION ALL SELECT 27 AS k, 'quarterly_count_priority_statement' AS metric_name, round(CAST(c_r AS DOUBLE), 2) AS metric_value, 'SKU/location records' AS metric_unit, 'bins due every quarter' AS calculation_note FROM kv
UNION ALL SELECT 28 AS k, 'historical_exposure_statement' AS metric_name, round(CAST(hist_rate AS DOUBLE), 2) AS metric_value, 'percent' AS metric_unit, 'looks back over all snapshots; says nothing about today' AS calculation_note FROM kv)
SELECT metric_name, metric_value, metric_unit, calculation_note FROM kpi
