-- Per month of 2025 and currency: open pipeline value at the start and end, and what changed it in between.
WITH months AS (
  SELECT unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 MONTH)) AS moment
), states AS (
  SELECT moment, deal_id, arg_max(struct_pack(pipeline := pipeline, stage_id := stage_id), entered_at) AS s
  FROM months JOIN stage_changes ON entered_at <= moment GROUP BY ALL
), kinds AS (
  SELECT moment, deal_id, coalesce(x.is_closed OR x.is_won, false) AS closed, coalesce(x.is_won, false) AS won
  FROM states LEFT JOIN stages x ON x.object_type = 'deals' AND x.pipeline_id = s.pipeline AND x.stage_id = s.stage_id
)
SELECT e.moment - INTERVAL 1 MONTH AS month, currency,
  coalesce(sum(amount) FILTER (NOT b.closed), 0) AS opening_value,
  coalesce(sum(amount) FILTER (b.moment IS NULL), 0) AS created_value,
  coalesce(sum(amount) FILTER (b.closed AND NOT e.closed), 0) AS reopened_value,
  coalesce(sum(amount) FILTER (NOT coalesce(b.closed, false) AND e.won), 0) AS won_value,
  coalesce(sum(amount) FILTER (NOT coalesce(b.closed, false) AND e.closed AND NOT e.won), 0) AS lost_value,
  coalesce(sum(amount) FILTER (NOT e.closed), 0) AS closing_value
FROM kinds e JOIN current_deals d ON d.id = e.deal_id LEFT JOIN kinds b ON b.deal_id = e.deal_id AND b.moment = e.moment - INTERVAL 1 MONTH
WHERE e.moment > TIMESTAMP '2025-01-01' GROUP BY ALL
