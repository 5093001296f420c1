-- Per deal stage: deals that entered it, conversion to the next stage, mean days in it and slipped close dates.
WITH stays AS (
  SELECT *, lead(entered_at) OVER w AS left_at, lead(due) OVER w AS due_then FROM stage_changes WINDOW w AS (PARTITION BY deal_id ORDER BY entered_at)
), figures AS (
  SELECT pipeline, stage_id, count(DISTINCT deal_id) AS entered, avg((epoch_us(left_at) - epoch_us(entered_at)) / 86400000000.0) AS avg_days,
    count(DISTINCT CASE WHEN due_then::DATE > due::DATE THEN deal_id END) AS slipped
  FROM stays GROUP BY ALL
), known AS (
  SELECT s.*, coalesce(entered, 0) AS entered, avg_days, coalesce(slipped, 0) AS slipped
  FROM stages s LEFT JOIN figures f ON s.pipeline_id = f.pipeline AND s.stage_id = f.stage_id WHERE object_type = 'deals'
), paired AS (
  SELECT k.*, (SELECT arg_min(struct_pack(stage_id := n.stage_id, entered := n.entered), (n.display_order, n.source_order)) FROM known n
    WHERE n.pipeline_id = k.pipeline_id AND (n.display_order, n.source_order) > (k.display_order, k.source_order)
      AND (NOT n.is_closed OR n.is_won) AND NOT k.is_closed) AS nxt
  FROM known k
)
SELECT pipeline_id, stage_id, nxt.stage_id AS next_stage_id, entered AS deals_entered, nxt.entered AS deals_entered_next,
  CASE WHEN entered > 0 THEN nxt.entered / entered * 100 END AS conversion_rate, avg_days, slipped AS slipped_deals,
  CASE WHEN entered > 0 THEN slipped / entered * 100 END AS slip_rate
FROM paired
