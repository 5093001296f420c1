-- Deal records failing each data-quality check, with the number of records each check looked at.
SELECT 'repeated_rows' AS check_name, ((SELECT count(*) FROM deals) - (SELECT count(DISTINCT id) FROM deals))::BIGINT AS affected,
  (SELECT count(*) FROM deals)::BIGINT AS checked
UNION ALL
SELECT name, affected, checked FROM (
  SELECT
    count(*) AS n_deals,
    count_if(NOT coalesce(d.is_closed, false) AND d.closedate < TIMESTAMP '2025-12-15 00:00:00') AS stale_open,
    count_if(lost) AS n_lost,
    count_if(lost AND NOT EXISTS (SELECT 1 FROM associations a WHERE a.from_type = 'deals' AND a.from_id = d.id
      AND a.to_type IN ('meetings', 'calls', 'emails', 'notes'))) AS ghost_lost,
    count_if(lost AND (d.closed_lost_reason IS NULL OR d.closed_lost_reason = '')) AS missing_lost_reason,
    count_if(d.hs_owner_id IS NULL OR d.hs_owner_id = '') AS no_owner,
    count_if(NOT (d.hs_owner_id IS NULL OR d.hs_owner_id = '') AND d.hs_owner_id NOT IN (SELECT CAST(owner_id AS VARCHAR) FROM owners)) AS unknown_owner,
    count_if(NOT EXISTS (SELECT 1 FROM stages s WHERE s.object_type = 'deals' AND s.pipeline_id = d.pipeline AND s.stage_id = d.dealstage)) AS unknown_stage,
    count_if(r.amount IS NOT NULL AND NOT regexp_full_match(r.amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS unreadable_amount,
    count_if(r.closedate IS NOT NULL AND (CASE WHEN regexp_full_match(r.closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(r.closedate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(r.closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(r.closedate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN r.closedate ELSE r.closedate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(r.closedate, '[0-9]+') AND r.closedate::BIGINT <= 9223372036854775 THEN make_timestamp(r.closedate::BIGINT * 1000) END) IS NULL) AS unreadable_closedate,
    count_if(d.is_closed IS NULL) AS unknown_closed_flag
  FROM (SELECT *, is_closed = true AND NOT is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' AS lost FROM current_deals) d
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM deals) WHERE rn = 1) r ON d.id = r.id
) t, LATERAL (VALUES
  ('stale_open', t.stale_open::BIGINT, t.n_deals::BIGINT), ('ghost_lost', t.ghost_lost::BIGINT, t.n_lost::BIGINT),
  ('missing_lost_reason', t.missing_lost_reason::BIGINT, t.n_lost::BIGINT), ('no_owner', t.no_owner::BIGINT, t.n_deals::BIGINT),
  ('unknown_owner', t.unknown_owner::BIGINT, t.n_deals::BIGINT), ('unknown_stage', t.unknown_stage::BIGINT, t.n_deals::BIGINT),
  ('unreadable_amount', t.unreadable_amount::BIGINT, t.n_deals::BIGINT),
  ('unreadable_closedate', t.unreadable_closedate::BIGINT, t.n_deals::BIGINT),
  ('unknown_closed_flag', t.unknown_closed_flag::BIGINT, t.n_deals::BIGINT)) v(name, affected, checked)
