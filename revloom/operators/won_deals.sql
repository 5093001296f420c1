-- Deals won in 2025 (UTC).
SELECT id, amount, currency, closedate, createdate, hs_owner_id, pipeline FROM current_deals
WHERE is_closed = true AND is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
