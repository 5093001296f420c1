-- Open pipeline snapshot: deals whose closed flag is false.
SELECT id, amount, currency, dealstage, pipeline, hs_owner_id, closedate FROM current_deals WHERE is_closed = false
