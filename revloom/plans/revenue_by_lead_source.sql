-- Won revenue of 2025 per lead source of each deal's first-created linked contact, and currency.
SELECT coalesce(f.src, '(no source)') AS lead_source, w.currency, sum(w.amount::DECIMAL(28,6))::DOUBLE AS total_revenue,
  count(*)::BIGINT AS deal_count
FROM (SELECT id, currency, amount FROM current_deals WHERE is_closed = true AND is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999') w
LEFT JOIN (
  SELECT deal, arg_min_null(src, (undated, createdate, contact)) AS src FROM (
    SELECT p.from_id AS deal, c.id AS contact, c.createdate, c.createdate IS NULL AS undated, c.hs_analytics_source AS src
    FROM (SELECT DISTINCT from_id, to_id FROM associations WHERE from_type = 'deals' AND to_type = 'contacts') p
    JOIN current_contacts c ON p.to_id = c.id)
  GROUP BY deal) f ON w.id = f.deal
GROUP BY 1, 2
