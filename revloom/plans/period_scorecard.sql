-- The rep scorecard for each example period; open deals are the same snapshot in every period.
SELECT g.period_name, g.hs_owner_id, g.currency,
  CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE coalesce(nullif(g.hs_owner_id, ''), 'Unassigned') END AS rep_name,
  open_pipeline, open_deals, closed_won_revenue, lost_revenue, deals_won, deals_lost, deals_won + deals_lost AS deals_closed,
  CASE WHEN deals_won + deals_lost = 0 THEN 0.0 ELSE printf('%.1f', (deals_won / (deals_won + deals_lost)) * 100)::DOUBLE END AS win_rate,
  CASE WHEN deals_won + deals_lost = 0 THEN 0.0 ELSE printf('%.1f', (deals_lost / (deals_won + deals_lost)) * 100)::DOUBLE END AS loss_rate,
  CASE WHEN deals_won > 0 THEN closed_won_revenue / deals_won ELSE 0.0 END AS avg_deal_size
FROM (
  SELECT period_name, hs_owner_id, currency,
    coalesce(sum(CASE WHEN o THEN a END)::DOUBLE, 0.0) AS open_pipeline, count_if(o)::BIGINT AS open_deals,
    coalesce(sum(CASE WHEN w THEN a END)::DOUBLE, 0.0) AS closed_won_revenue,
    coalesce(sum(CASE WHEN l THEN a END)::DOUBLE, 0.0) AS lost_revenue,
    count_if(w)::BIGINT AS deals_won, count_if(l)::BIGINT AS deals_lost
  FROM (SELECT p.period_name, d.hs_owner_id, d.currency, d.amount::DECIMAL(28,6) AS a,
          d.is_closed = false AND d.hs_owner_id IS NOT NULL AS o,
          d.is_closed = true AND d.closedate BETWEEN p.period_start AND p.period_end AND d.is_won AND d.hs_owner_id IS NOT NULL AS w,
          d.is_closed = true AND d.closedate BETWEEN p.period_start AND p.period_end AND NOT d.is_won AND d.hs_owner_id IS NOT NULL AS l
        FROM current_deals d CROSS JOIN (VALUES
  ('mtd', TIMESTAMP '2025-12-01 00:00:00', TIMESTAMP '2025-12-15 00:00:00'),
  ('last_month', TIMESTAMP '2025-11-01 00:00:00', TIMESTAMP '2025-11-30 23:59:59'),
  ('Jun', TIMESTAMP '2025-06-01 00:00:00', TIMESTAMP '2025-06-30 23:59:59'),
  ('q4', TIMESTAMP '2025-10-01 00:00:00', TIMESTAMP '2025-12-31 23:59:59.999999'),
  ('q1-2024', TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-03-31 23:59:59.999999'),
  ('45d', TIMESTAMP '2025-10-31 00:00:00', TIMESTAMP '2025-12-15 00:00:00'),
  ('3m', TIMESTAMP '2025-09-16 00:00:00', TIMESTAMP '2025-12-15 00:00:00'),
  ('soon', TIMESTAMP '2025-09-16 00:00:00', TIMESTAMP '2025-12-15 00:00:00')) p(period_name, period_start, period_end)
        WHERE d.is_closed = false OR (d.is_closed = true AND d.closedate BETWEEN p.period_start AND p.period_end))
  GROUP BY 1, 2, 3) g
LEFT JOIN current_owners o ON g.hs_owner_id = CAST(o.owner_id AS VARCHAR)
