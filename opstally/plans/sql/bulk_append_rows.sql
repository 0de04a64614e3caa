SELECT * FROM stock_movements
UNION ALL
(SELECT * FROM stock_movements
 ORDER BY transaction_id NULLS FIRST, transaction_date NULLS FIRST, sku NULLS FIRST,
          location NULLS FIRST, zone NULLS FIRST, transaction_type NULLS FIRST, quantity NULLS FIRST,
          shift NULLS FIRST, reference_id NULLS FIRST, posted_at NULLS FIRST
 LIMIT 100)
