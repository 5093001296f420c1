-- Each deal's 'Stage (Pipeline)' label by pipeline and stage.
SELECT d.id, d.pipeline, d.dealstage,
  CASE WHEN s.stage_id IS NULL THEN d.dealstage WHEN s.pipeline_label <> '' THEN s.label || ' (' || s.pipeline_label || ')' ELSE s.label END AS stage_label,
  coalesce(s.pipeline_label, '') AS pipeline_label
FROM current_deals d LEFT JOIN (SELECT DISTINCT ON (pipeline_id, stage_id) * FROM stages WHERE object_type = 'deals') s
  ON d.pipeline = s.pipeline_id AND d.dealstage = s.stage_id
