-- Open deals due in December 2025 (through 2026-01-01 00:00) in Commit, Highly Likely or Best Case.
SELECT d.id, CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE coalesce(nullif(d.hs_owner_id, ''), 'Unassigned') END AS rep_name,
  d.currency, d.amount, p.prob AS probability,
  CASE WHEN p.prob >= 0.8 OR lower(d.hs_forecast_category) = 'commit' OR p.lab LIKE '%proposal%' OR p.lab LIKE '%contract%' THEN 'Commit'
       WHEN p.prob >= 0.5 THEN 'Highly Likely' ELSE 'Best Case' END AS bucket
FROM current_deals d
LEFT JOIN current_owners o ON d.hs_owner_id = CAST(o.owner_id AS VARCHAR)
LEFT JOIN (SELECT stage_id, printf('%.2f', CASE WHEN probability > 1 THEN probability / 100 ELSE probability END)::DOUBLE AS p0, lower(label) AS l0
           FROM (SELECT *, row_number() OVER (PARTITION BY stage_id ORDER BY source_order DESC) AS r FROM stages) WHERE r = 1) s ON d.dealstage = s.stage_id,
LATERAL (SELECT coalesce(s.p0, 0.0) AS prob, coalesce(s.l0, '') AS lab) p
WHERE d.is_closed = false AND d.closedate BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
