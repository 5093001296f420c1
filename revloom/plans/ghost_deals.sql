-- Lost deals of 2025 with no link to a meeting, call, email or note.
SELECT id, hs_owner_id, amount, currency FROM current_deals d
WHERE is_closed = true AND NOT is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' AND NOT EXISTS (SELECT 1 FROM associations a WHERE a.from_type = 'deals' AND a.from_id = d.id
  AND a.to_type IN ('meetings', 'calls', 'emails', 'notes'))
