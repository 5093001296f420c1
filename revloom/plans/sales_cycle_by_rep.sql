-- Per owner: 2025 wins with both dates, mean and median floored days from creation to close.
SELECT g.hs_owner_id, CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE coalesce(nullif(g.hs_owner_id, ''), 'Unassigned') END AS rep_name,
  g.deal_count, g.avg_days, g.median_days
FROM (SELECT hs_owner_id, count(*)::BIGINT AS deal_count, avg(days) AS avg_days, median(days)::DOUBLE AS median_days
      FROM (SELECT hs_owner_id, floor((epoch_us(closedate) - epoch_us(createdate)) / 86400000000.0) AS days FROM current_deals
            WHERE is_closed = true AND is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' AND createdate IS NOT NULL AND hs_owner_id IS NOT NULL)
      GROUP BY 1) g
LEFT JOIN current_owners o ON g.hs_owner_id = CAST(o.owner_id AS VARCHAR)
