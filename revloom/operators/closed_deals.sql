-- Deals closed in 2025 (UTC), won or lost.
SELECT id, amount, currency, is_won, closedate, createdate, hs_owner_id, pipeline FROM current_deals
WHERE is_closed = true AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
