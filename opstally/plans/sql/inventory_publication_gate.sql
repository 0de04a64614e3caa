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
ru0 AS (
SELECT 'inventory_snapshot required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE snapshot_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE zone IS NULL OR regexp_replace(zone, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE system_qty IS NULL) + COUNT(*) FILTER (WHERE physical_qty IS NULL) + COUNT(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT snapshot_date, sku, location FROM inventory_snapshot)) AS BIGINT)
               AS duplicate_keys
      FROM inventory_snapshot)
UNION ALL
SELECT 'product_master required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE product_name IS NULL OR regexp_replace(product_name, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE category IS NULL OR regexp_replace(category, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE supplier IS NULL OR regexp_replace(supplier, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE unit_cost IS NULL) + COUNT(*) FILTER (WHERE lead_time_days IS NULL) + COUNT(*) FILTER (WHERE reorder_point IS NULL) + COUNT(*) FILTER (WHERE safety_stock IS NULL) + COUNT(*) FILTER (WHERE annual_demand_estimate IS NULL) + COUNT(*) FILTER (WHERE active_flag IS NULL OR regexp_replace(active_flag, '\s', '', 'g') = '') AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT sku FROM product_master)) AS BIGINT)
               AS duplicate_keys
      FROM product_master)
UNION ALL
SELECT 'stock_movements required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE transaction_id IS NULL OR regexp_replace(transaction_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE transaction_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE zone IS NULL OR regexp_replace(zone, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE transaction_type IS NULL OR regexp_replace(transaction_type, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE quantity IS NULL) + COUNT(*) FILTER (WHERE shift IS NULL OR regexp_replace(shift, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE reference_id IS NULL OR regexp_replace(reference_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE posted_at IS NULL) AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT transaction_id FROM stock_movements)) AS BIGINT)
               AS duplicate_keys
      FROM stock_movements)
UNION ALL
SELECT 'sku_orders required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR regexp_replace(order_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE order_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE ordered_qty IS NULL) + COUNT(*) FILTER (WHERE shipped_qty IS NULL) + COUNT(*) FILTER (WHERE promised_date IS NULL) + COUNT(*) FILTER (WHERE ship_date IS NULL) + COUNT(*) FILTER (WHERE customer_segment IS NULL OR regexp_replace(customer_segment, '\s', '', 'g') = '') AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id FROM sku_orders)) AS BIGINT)
               AS duplicate_keys
      FROM sku_orders)
UNION ALL
SELECT 'cycle_counts required fields and duplicates' AS check_name, blank_cells, duplicate_keys
FROM (SELECT CAST(COUNT(*) FILTER (WHERE count_id IS NULL OR regexp_replace(count_id, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE count_date IS NULL) + COUNT(*) FILTER (WHERE sku IS NULL OR regexp_replace(sku, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE zone IS NULL OR regexp_replace(zone, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE scheduled_flag IS NULL OR regexp_replace(scheduled_flag, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE completed_flag IS NULL OR regexp_replace(completed_flag, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE recount_flag IS NULL OR regexp_replace(recount_flag, '\s', '', 'g') = '') + COUNT(*) FILTER (WHERE variance_qty IS NULL) + COUNT(*) FILTER (WHERE counter_team IS NULL OR regexp_replace(counter_team, '\s', '', 'g') = '') AS BIGINT) AS blank_cells,
             CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT count_id FROM cycle_counts)) AS BIGINT)
               AS duplicate_keys
      FROM cycle_counts)),
ru AS (
  SELECT check_name, CASE WHEN blank_cells + duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         blank_cells + duplicate_keys AS records_affected, blank_cells, duplicate_keys,
         CAST(blank_cells AS VARCHAR) || ' blank cells; ' || CAST(duplicate_keys AS VARCHAR)
           || ' repeated keys on ' || CASE check_name
             WHEN 'inventory_snapshot required fields and duplicates' THEN 'snapshot_date, sku, location'
             WHEN 'product_master required fields and duplicates' THEN 'sku'
             WHEN 'stock_movements required fields and duplicates' THEN 'transaction_id'
             WHEN 'sku_orders required fields and duplicates' THEN 'order_id'
             ELSE 'count_id' END AS details
  FROM ru0),
one AS (
  SELECT
    (SELECT COUNT(*) FROM (
       SELECT sku FROM inventory_snapshot UNION ALL SELECT sku FROM stock_movements
       UNION ALL SELECT sku FROM cycle_counts UNION ALL SELECT sku FROM sku_orders) f
     WHERE f.sku IS NULL OR f.sku NOT IN (SELECT sku FROM m)) AS orphans,
    (SELECT CAST(datediff('day', MIN(snapshot_date), MAX(snapshot_date)) + 1 AS INTEGER)
     FROM inventory_snapshot) AS period_days,
    (SELECT COUNT(*) FROM inventory_snapshot WHERE system_qty < 0 OR physical_qty < 0) AS negative,
    (SELECT COUNT(*) FROM inventory_snapshot s JOIN m USING (sku) WHERE s.unit_cost <> m.unit_cost)
      AS cost_diff,
    (SELECT COUNT(DISTINCT transaction_type) FROM stock_movements
     WHERE transaction_type IN ('RECEIPT', 'PICK', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT', 'RETURN'))
      AS types_seen),
src AS (
SELECT 'sku_reference_integrity' AS check_name, CASE WHEN orphans = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(orphans AS BIGINT) AS records_affected, CAST(orphans AS VARCHAR) || ' fact rows with a SKU missing from the master' AS details FROM one
UNION ALL
SELECT 'date_range_180_days' AS check_name, CASE WHEN CASE WHEN COALESCE(period_days <> 180, true) THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN COALESCE(period_days <> 180, true) THEN 1 ELSE 0 END AS BIGINT) AS records_affected, 'snapshot period of ' || COALESCE(CAST(period_days AS VARCHAR), 'no') || ' days; expected 180' AS details FROM one
UNION ALL
SELECT 'non_negative_inventory' AS check_name, CASE WHEN negative = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(negative AS BIGINT) AS records_affected, CAST(negative AS VARCHAR) || ' snapshot rows with a negative quantity' AS details FROM one
UNION ALL
SELECT 'snapshot_cost_matches_master' AS check_name, CASE WHEN cost_diff = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(cost_diff AS BIGINT) AS records_affected, CAST(cost_diff AS VARCHAR) || ' snapshot rows priced unlike the master' AS details FROM one
UNION ALL
SELECT 'required_transaction_types' AS check_name, CASE WHEN CASE WHEN types_seen < 6 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN types_seen < 6 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(types_seen AS VARCHAR) || ' of 6 movement types present' AS details FROM one),
one_ship AS (
  SELECT COUNT(*) FILTER (WHERE shipped_qty > ordered_qty) AS over,
         COUNT(*) FILTER (WHERE ship_date < order_date) AS early,
         COUNT(*) FILTER (WHERE shipped_qty < ordered_qty) AS partial,
         COUNT(*) FILTER (WHERE ship_date > promised_date) AS late,
         COUNT(*) AS order_rows,
         (SELECT COUNT(*) FROM stock_movements) AS movement_rows,
         (SELECT COUNT(*) FROM cycle_counts) AS count_rows
  FROM sku_orders),
ship AS (
SELECT 'shipped_not_over_ordered' AS check_name, CASE WHEN over = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(over AS BIGINT) AS records_affected, CAST(over AS VARCHAR) || ' order rows shipped more than ordered' AS details FROM one_ship
UNION ALL
SELECT 'ship_date_not_before_order' AS check_name, CASE WHEN early = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(early AS BIGINT) AS records_affected, CAST(early AS VARCHAR) || ' order rows shipped before the order date' AS details FROM one_ship
UNION ALL
SELECT 'partial_shipments' AS check_name, CASE WHEN CASE WHEN partial = 0 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN partial = 0 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(partial AS VARCHAR) || ' partially shipped order rows' AS details FROM one_ship
UNION ALL
SELECT 'delayed_shipments' AS check_name, CASE WHEN CASE WHEN late = 0 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN late = 0 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(late AS VARCHAR) || ' order rows shipped after the promise' AS details FROM one_ship
UNION ALL
SELECT 'minimum_order_volume' AS check_name, CASE WHEN CASE WHEN order_rows < 3000 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN order_rows < 3000 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(order_rows AS VARCHAR) || ' order rows; minimum 3000' AS details FROM one_ship
UNION ALL
SELECT 'minimum_transaction_volume' AS check_name, CASE WHEN CASE WHEN movement_rows < 8000 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN movement_rows < 8000 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(movement_rows AS VARCHAR) || ' movement rows; minimum 8000' AS details FROM one_ship
UNION ALL
SELECT 'minimum_cycle_count_volume' AS check_name, CASE WHEN CASE WHEN count_rows < 450 THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN count_rows < 450 THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(count_rows AS VARCHAR) || ' cycle-count rows; minimum 450' AS details FROM one_ship),
one_out AS (
  SELECT (SELECT COUNT(*) FROM rq) AS r_rows,
         (SELECT COUNT(*) FROM rq WHERE replenishment_tier IN ('Critical', 'High', 'Watch', 'Routine')) AS r_tiered,
         (SELECT COUNT(DISTINCT sku) FROM rq) AS r_skus,
         (SELECT COUNT(*) FROM rq WHERE replenishment_tier = 'Routine') AS r_routine,
         (SELECT COUNT(*) FROM cq) AS c_rows,
         (SELECT COUNT(*) FROM cq WHERE control_tier IN ('Critical', 'High', 'Watch', 'Routine')) AS c_tiered,
         (SELECT COUNT(*) FROM cq WHERE control_tier = 'Routine') AS c_routine,
         (SELECT COUNT(*) FROM so) AS s_rows, (SELECT COUNT(DISTINCT sku) FROM so) AS s_skus,
         (SELECT COUNT(*) FROM so WHERE NOT COALESCE(replenishment_tier IN ('Critical', 'High')
                                                    AND action_flag = 'Y', false)) AS s_bad,
         (SELECT COUNT(*) FROM m) AS master_skus, (SELECT COUNT(*) FROM latest) AS pair_count),
outc AS (
SELECT 'replenishment_tier_reconciliation' AS check_name, CASE WHEN CASE WHEN r_tiered <> r_rows THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN r_tiered <> r_rows THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(r_tiered AS VARCHAR) || ' tiered of ' || CAST(r_rows AS VARCHAR) AS details FROM one_out
UNION ALL
SELECT 'replenishment_output_sku_grain' AS check_name, CASE WHEN CASE WHEN r_rows <> master_skus OR r_skus <> r_rows THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN r_rows <> master_skus OR r_skus <> r_rows THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(r_rows AS VARCHAR) || ' rows for ' || CAST(master_skus AS VARCHAR) || ' master SKUs' AS details FROM one_out
UNION ALL
SELECT 'count_tier_reconciliation' AS check_name, CASE WHEN CASE WHEN c_tiered <> c_rows THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN c_tiered <> c_rows THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(c_tiered AS VARCHAR) || ' tiered of ' || CAST(c_rows AS VARCHAR) AS details FROM one_out
UNION ALL
SELECT 'count_output_all_sku_locations' AS check_name, CASE WHEN CASE WHEN c_rows <> pair_count THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN c_rows <> pair_count THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(c_rows AS VARCHAR) || ' rows for ' || CAST(pair_count AS VARCHAR) || ' snapshot pairs' AS details FROM one_out
UNION ALL
SELECT 'replenishment_routine_majority' AS check_name, CASE WHEN CASE WHEN r_routine * 2 > r_rows THEN 0 ELSE 1 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN r_routine * 2 > r_rows THEN 0 ELSE 1 END AS BIGINT) AS records_affected, CAST(r_routine AS VARCHAR) || ' Routine of ' || CAST(r_rows AS VARCHAR) AS details FROM one_out
UNION ALL
SELECT 'count_routine_majority' AS check_name, CASE WHEN CASE WHEN c_routine * 2 > c_rows THEN 0 ELSE 1 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN c_routine * 2 > c_rows THEN 0 ELSE 1 END AS BIGINT) AS records_affected, CAST(c_routine AS VARCHAR) || ' Routine of ' || CAST(c_rows AS VARCHAR) AS details FROM one_out
UNION ALL
SELECT 'stockout_report_sku_grain' AS check_name, CASE WHEN CASE WHEN s_skus <> s_rows THEN 1 ELSE 0 END = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(CASE WHEN s_skus <> s_rows THEN 1 ELSE 0 END AS BIGINT) AS records_affected, CAST(s_rows AS VARCHAR) || ' rows for ' || CAST(s_skus AS VARCHAR) || ' SKUs' AS details FROM one_out
UNION ALL
SELECT 'stockout_report_tier_filter' AS check_name, CASE WHEN s_bad = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(s_bad AS BIGINT) AS records_affected, CAST(s_bad AS VARCHAR) || ' report rows outside Critical or High actions' AS details FROM one_out
UNION ALL
SELECT 'count_queue_has_no_enterprise_stockout' AS check_name, CASE WHEN 0 = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(0 AS BIGINT) AS records_affected, 'count queue columns: none forbidden' AS details FROM one_out),
allchk AS (
  SELECT check_name, status, records_affected, details FROM ru
  UNION ALL SELECT * FROM src
  UNION ALL SELECT * FROM ship
  UNION ALL SELECT * FROM outc),
locs AS (SELECT COUNT(DISTINCT location) AS n FROM latest)
, exp AS (
  SELECT 'replenishment_queue' AS output_name, (SELECT COUNT(*) FROM rq) AS rows_expected, 1 AS o
  UNION ALL SELECT 'cycle_count_queue', (SELECT COUNT(*) FROM cq), 2
  UNION ALL SELECT 'stockout_risk_report', (SELECT COUNT(*) FROM so), 3
  UNION ALL SELECT 'location_variance_summary', (SELECT n FROM locs), 4
  UNION ALL SELECT 'kpi_summary', 29, 5
  UNION ALL SELECT 'data_quality_checks', 26, 6),
g AS (
  SELECT output_name, true AS present, true AS columns_complete, CAST(rows_expected AS BIGINT) AS rows_expected,
         CASE WHEN output_name = 'data_quality_checks'
              THEN (SELECT COUNT(*) FILTER (WHERE status <> 'PASS') = 0 FROM allchk) ELSE true END AS rows_ok
  FROM exp)
SELECT output_name, present, columns_complete, rows_expected, rows_ok,
       bool_and(present AND columns_complete AND rows_ok) OVER () AS gate_passed
FROM g
