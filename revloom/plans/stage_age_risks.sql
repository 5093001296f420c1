-- Deals that have been in their open stage for more than 30 days on 15 December 2025.
WITH past AS (
  SELECT *, coalesce(lag(pipeline) OVER w IS DISTINCT FROM pipeline OR lag(stage_id) OVER w IS DISTINCT FROM stage_id OR lag(deal_id) OVER w IS NULL, true) AS moved
  FROM stage_changes WHERE entered_at <= TIMESTAMP '2025-12-15' WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at)
), held AS (
  SELECT deal_id, arg_max(struct_pack(pipeline := pipeline, stage_id := stage_id), entered_at) AS s, max(entered_at) FILTER (moved) AS since FROM past GROUP BY ALL
)
SELECT d.id, s.pipeline, s.stage_id,
  CASE WHEN x.stage_id IS NULL THEN s.stage_id WHEN x.pipeline_label <> '' THEN x.label || ' (' || x.pipeline_label || ')' ELSE x.label END AS stage_label,
  since, (epoch_us(TIMESTAMP '2025-12-15') - epoch_us(since)) / 86400000000.0 AS days_in_stage,
  CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE coalesce(nullif(d.hs_owner_id, ''), 'Unassigned') END AS rep_name, d.amount, d.currency
FROM held JOIN current_deals d ON d.id = deal_id LEFT JOIN stages x ON x.object_type = 'deals' AND x.pipeline_id = s.pipeline AND x.stage_id = s.stage_id
LEFT JOIN current_owners o ON d.hs_owner_id = CAST(o.owner_id AS VARCHAR)
WHERE since < TIMESTAMP '2025-11-15' AND NOT coalesce(x.is_closed OR x.is_won, false)
