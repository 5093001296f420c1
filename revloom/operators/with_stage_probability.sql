-- Each deal's normalised stage probability (default 0.5) and lower-cased label, by stage id alone.
SELECT d.id, d.dealstage,
  CASE WHEN s.stage_id IS NULL THEN 0.5 ELSE printf('%.2f', CASE WHEN s.probability > 1 THEN s.probability / 100 ELSE s.probability END)::DOUBLE END AS probability,
  coalesce(lower(s.label), '') AS stage_label
FROM current_deals d LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stage_id ORDER BY source_order DESC) AS r FROM stages) WHERE r = 1) s
  ON d.dealstage = s.stage_id
