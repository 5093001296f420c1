-- Properties found in current records or declared, with record and fill counts and declared metadata.
WITH found AS (
SELECT 'deals' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT dealname, amount, dealstage, pipeline, closedate, createdate, hs_lastmodifieddate, hs_owner_id, hs_deal_stage_probability, hs_forecast_category, hs_is_closed, hs_is_closed_won, deal_currency_code, hs_acv, hs_arr, hs_mrr, hs_tcv, closed_lost_reason, notes_last_contacted, notes_last_updated, hs_next_step FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM deals) WHERE rn = 1) ) UNPIVOT INCLUDE NULLS (value FOR name IN (dealname, amount, dealstage, pipeline, closedate, createdate, hs_lastmodifieddate, hs_owner_id, hs_deal_stage_probability, hs_forecast_category, hs_is_closed, hs_is_closed_won, deal_currency_code, hs_acv, hs_arr, hs_mrr, hs_tcv, closed_lost_reason, notes_last_contacted, notes_last_updated, hs_next_step)) GROUP BY name
UNION ALL
SELECT 'contacts' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT email, firstname, lastname, lifecyclestage, hs_lead_status, hs_owner_id, createdate, hs_lastmodifieddate, hs_analytics_source, hs_analytics_source_data_1, hs_analytics_source_data_2, hs_lifecyclestage_lead_date, hs_lifecyclestage_marketingqualifiedlead_date, hs_lifecyclestage_salesqualifiedlead_date, hs_lifecyclestage_opportunity_date, hs_lifecyclestage_customer_date FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM contacts) WHERE rn = 1) ) UNPIVOT INCLUDE NULLS (value FOR name IN (email, firstname, lastname, lifecyclestage, hs_lead_status, hs_owner_id, createdate, hs_lastmodifieddate, hs_analytics_source, hs_analytics_source_data_1, hs_analytics_source_data_2, hs_lifecyclestage_lead_date, hs_lifecyclestage_marketingqualifiedlead_date, hs_lifecyclestage_salesqualifiedlead_date, hs_lifecyclestage_opportunity_date, hs_lifecyclestage_customer_date)) GROUP BY name
UNION ALL
SELECT 'companies' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT name, domain, industry, annualrevenue, numberofemployees, hs_owner_id, createdate, hs_lastmodifieddate, lifecyclestage, hs_lead_status, country, city, state FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM companies) WHERE rn = 1) ) UNPIVOT INCLUDE NULLS (value FOR name IN (name, domain, industry, annualrevenue, numberofemployees, hs_owner_id, createdate, hs_lastmodifieddate, lifecyclestage, hs_lead_status, country, city, state)) GROUP BY name
UNION ALL
SELECT 'calls' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_call_direction, hs_call_duration, hs_call_status FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_type, id ORDER BY updated_at DESC) AS rn FROM engagements) WHERE rn = 1) WHERE activity_type = 'calls') UNPIVOT INCLUDE NULLS (value FOR name IN (hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_call_direction, hs_call_duration, hs_call_status)) GROUP BY name
UNION ALL
SELECT 'emails' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_email_direction, hs_email_status, hs_body_preview FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_type, id ORDER BY updated_at DESC) AS rn FROM engagements) WHERE rn = 1) WHERE activity_type = 'emails') UNPIVOT INCLUDE NULLS (value FOR name IN (hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_email_direction, hs_email_status, hs_body_preview)) GROUP BY name
UNION ALL
SELECT 'meetings' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_meeting_outcome, hs_meeting_start_time, hs_meeting_end_time FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_type, id ORDER BY updated_at DESC) AS rn FROM engagements) WHERE rn = 1) WHERE activity_type = 'meetings') UNPIVOT INCLUDE NULLS (value FOR name IN (hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_meeting_outcome, hs_meeting_start_time, hs_meeting_end_time)) GROUP BY name
UNION ALL
SELECT 'notes' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_body_preview FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_type, id ORDER BY updated_at DESC) AS rn FROM engagements) WHERE rn = 1) WHERE activity_type = 'notes') UNPIVOT INCLUDE NULLS (value FOR name IN (hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_body_preview)) GROUP BY name
UNION ALL
SELECT 'tasks' AS object_type, name, count(*) AS record_count, count_if(value IS NOT NULL AND value <> '') AS filled_count
FROM (SELECT hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_task_status, hs_task_priority FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_type, id ORDER BY updated_at DESC) AS rn FROM engagements) WHERE rn = 1) WHERE activity_type = 'tasks') UNPIVOT INCLUDE NULLS (value FOR name IN (hs_timestamp, hs_owner_id, hs_createdate, hs_lastmodifieddate, hs_task_status, hs_task_priority)) GROUP BY name
UNION ALL
SELECT c.object_type, c.name, n.record_count, count_if(c.filled) AS filled_count
FROM (SELECT object_type, id, p.name AS name, bool_or(p.value IS NOT NULL AND p.value <> '') AS filled
      FROM (SELECT object_type, id, unnest(properties) AS p FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM custom_records) WHERE rn = 1) WHERE NOT archived)
      GROUP BY 1, 2, 3) c
JOIN (SELECT object_type, count(*) AS record_count FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM custom_records) WHERE rn = 1) WHERE NOT archived GROUP BY 1) n USING (object_type)
GROUP BY c.object_type, c.name, n.record_count
),
type_counts AS (SELECT object_type, max(record_count) AS record_count FROM found GROUP BY 1),
declared AS (SELECT DISTINCT ON (object_type, name) object_type, name, label, type FROM property_defs)
SELECT object_type, name,
  coalesce(f.record_count, t.record_count, 0)::BIGINT AS record_count, coalesce(f.filled_count, 0)::BIGINT AS filled_count,
  f.name IS NOT NULL AS present, d.name IS NOT NULL AS declared, d.label, d.type
FROM found f FULL OUTER JOIN declared d USING (object_type, name) LEFT JOIN type_counts t USING (object_type)
