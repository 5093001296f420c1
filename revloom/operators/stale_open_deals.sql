-- Deals not closed whose close date is before 2025-12-15.
SELECT id, closedate, hs_owner_id, amount, currency FROM current_deals
WHERE NOT coalesce(is_closed, false) AND closedate < TIMESTAMP '2025-12-15 00:00:00'
