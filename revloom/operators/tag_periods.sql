-- Won deals paired with each example period (as of 2025-12-15) containing their close date.
SELECT p.period_name, p.period_start, p.period_end, d.id FROM current_deals d JOIN (VALUES
  ('mtd', TIMESTAMP '2025-12-01 00:00:00', TIMESTAMP '2025-12-15 00:00:00'),
  ('last_month', TIMESTAMP '2025-11-01 00:00:00', TIMESTAMP '2025-11-30 23:59:59'),
  ('Jun', TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-30 23:59:59'),
  ('q4', TIMESTAMP '2025-10-01 00:00:00', TIMESTAMP '2025-12-31 23:59:59.999999'),
  ('q1-2024', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:59:59.999999'),
  ('45d', TIMESTAMP '2025-10-31 00:00:00', TIMESTAMP '2025-12-15 00:00:00'),
  ('3m', TIMESTAMP '2025-09-16 00:00:00', TIMESTAMP '2025-12-15 00:00:00'),
  ('soon', TIMESTAMP '2025-09-16 00:00:00', TIMESTAMP '2025-12-15 00:00:00')) p(period_name, period_start, period_end)
  ON d.closedate BETWEEN p.period_start AND p.period_end WHERE d.is_closed = true AND d.is_won
