-- Distinct linked meetings per deal closed in 2025, zero included.
SELECT d.id, d.is_won, coalesce(m.n, 0)::BIGINT AS meeting_count FROM current_deals d
LEFT JOIN (SELECT from_id, count(DISTINCT to_id) AS n FROM associations WHERE from_type = 'deals' AND to_type = 'meetings' GROUP BY 1) m
  ON d.id = m.from_id
WHERE d.is_closed = true AND d.closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
