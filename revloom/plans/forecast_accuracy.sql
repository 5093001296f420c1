-- Per month of 2025 and currency: the weighted forecast at the month's first instant and the revenue then won.
WITH months AS (
  SELECT unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS month
), states AS (
  SELECT month, deal_id, arg_max(struct_pack(pipeline := pipeline, stage_id := stage_id, due := due), entered_at) AS s
  FROM months JOIN stage_changes ON entered_at <= month GROUP BY ALL
), probabilities AS (
  SELECT stage_id, printf('%.2f', CASE WHEN probability > 1 THEN probability / 100 ELSE probability END)::DOUBLE AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY stage_id ORDER BY source_order DESC) AS r FROM stages) WHERE r = 1
), forecast AS (
  SELECT month, currency, sum(amount * coalesce(p, 0.5)) AS value, count(*) AS n
  FROM states JOIN current_deals d ON d.id = deal_id LEFT JOIN probabilities q ON q.stage_id = s.stage_id
  WHERE date_trunc('month', s.due) = month
    AND NOT EXISTS (SELECT 1 FROM stages x WHERE x.pipeline_id = s.pipeline AND x.stage_id = s.stage_id AND (x.is_closed OR x.is_won))
  GROUP BY ALL
), actual AS (
  SELECT date_trunc('month', closedate) AS month, currency, sum(amount) AS value, count(*) AS n
  FROM current_deals WHERE is_closed AND is_won AND closedate >= TIMESTAMP '2025-01-01' AND closedate < TIMESTAMP '2026-01-01' GROUP BY ALL
)
SELECT month, currency, coalesce(f.value, 0) AS forecast_value, coalesce(f.n, 0) AS forecast_deals, coalesce(a.value, 0) AS actual_revenue,
  coalesce(a.n, 0) AS deals_won, CASE WHEN f.value <> 0 THEN coalesce(a.value, 0) / f.value * 100 END AS accuracy_pct
FROM forecast f FULL JOIN actual a USING (month, currency)
