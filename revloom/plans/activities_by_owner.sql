-- Activities of 2025 per owner and type with the owner's name, else the raw owner text.
SELECT g.hs_owner_id, g.activity_type, g.n AS activity_count,
  CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE g.hs_owner_id END AS owner_name
FROM (SELECT hs_owner_id, activity_type, count(*)::BIGINT AS n FROM period_activities WHERE hs_owner_id IS NOT NULL GROUP BY 1, 2) g
LEFT JOIN current_owners o ON g.hs_owner_id = CAST(o.owner_id AS VARCHAR)
