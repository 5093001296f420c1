-- Each deal's rep name: the owner's full name, else the raw id, else 'Unassigned'.
SELECT d.id, d.hs_owner_id,
  CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE coalesce(nullif(d.hs_owner_id, ''), 'Unassigned') END AS owner_name
FROM current_deals d LEFT JOIN current_owners o ON d.hs_owner_id = CAST(o.owner_id AS VARCHAR)
