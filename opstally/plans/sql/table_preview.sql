SELECT * FROM stock_movements
ORDER BY transaction_id ASC NULLS LAST, transaction_date ASC NULLS LAST, sku ASC NULLS LAST,
         location ASC NULLS LAST, zone ASC NULLS LAST, transaction_type ASC NULLS LAST,
         quantity ASC NULLS LAST, shift ASC NULLS LAST, reference_id ASC NULLS LAST,
         posted_at ASC NULLS LAST
LIMIT 10
