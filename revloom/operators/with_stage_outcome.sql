-- Each deal's outcome from its stage flags: won, lost, open, or null when the stage is unknown.
SELECT d.id, d.pipeline, d.dealstage,
  CASE WHEN s.stage_id IS NULL THEN NULL WHEN s.is_won THEN 'won' WHEN s.is_closed THEN 'lost' ELSE 'open' END AS stage_outcome
FROM current_deals d LEFT JOIN (SELECT DISTINCT ON (pipeline_id, stage_id) * FROM stages WHERE object_type = 'deals') s
  ON d.pipeline = s.pipeline_id AND d.dealstage = s.stage_id
