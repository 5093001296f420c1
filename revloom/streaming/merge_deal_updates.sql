-- The deals table after the change feed: newest version per id, feed wins ties, archived removed.
SELECT id, timezone('UTC', updated_at) AS updated_at, dealname, amount, dealstage, pipeline, closedate, createdate, hs_lastmodifieddate, hs_owner_id, hs_deal_stage_probability, hs_forecast_category, hs_is_closed, hs_is_closed_won, deal_currency_code, hs_acv, hs_arr, hs_mrr, hs_tcv, closed_lost_reason, notes_last_contacted, notes_last_updated, hs_next_step
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, src DESC) AS rn FROM (
  SELECT id, updated_at, dealname, amount, dealstage, pipeline, closedate, createdate, hs_lastmodifieddate, hs_owner_id, hs_deal_stage_probability, hs_forecast_category, hs_is_closed, hs_is_closed_won, deal_currency_code, hs_acv, hs_arr, hs_mrr, hs_tcv, closed_lost_reason, notes_last_contacted, notes_last_updated, hs_next_step, false AS archived, 0 AS src FROM deals
  UNION ALL SELECT id, updated_at, dealname, amount, dealstage, pipeline, closedate, createdate, hs_lastmodifieddate, hs_owner_id, hs_deal_stage_probability, hs_forecast_category, hs_is_closed, hs_is_closed_won, deal_currency_code, hs_acv, hs_arr, hs_mrr, hs_tcv, closed_lost_reason, notes_last_contacted, notes_last_updated, hs_next_step, coalesce(archived, false), 1 FROM deal_updates))
WHERE rn = 1 AND NOT archived
