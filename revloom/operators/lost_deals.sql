-- Deals lost in 2025 (UTC): closed and not won.
SELECT id, amount, currency, closedate, hs_owner_id, closed_lost_reason, dealname FROM current_deals
WHERE is_closed = true AND NOT is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
