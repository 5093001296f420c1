-- Each funnel stage's count as a share of the largest stage.
SELECT stage, stage_order, contact_count,
  CASE WHEN max(contact_count) OVER () = 0 THEN 0.0 ELSE contact_count / max(contact_count) OVER () END AS share
FROM (SELECT stage, stage_order, contact_count FROM (
  SELECT count(*) AS n,
    count_if(hs_lifecyclestage_lead_date >= TIMESTAMP '1970-01-01 00:00:00.001') AS lead,
    count_if(hs_lifecyclestage_marketingqualifiedlead_date >= TIMESTAMP '1970-01-01 00:00:00.001') AS mql,
    count_if(hs_lifecyclestage_salesqualifiedlead_date >= TIMESTAMP '1970-01-01 00:00:00.001') AS sql_,
    count_if(hs_lifecyclestage_opportunity_date >= TIMESTAMP '1970-01-01 00:00:00.001') AS opp,
    count_if(hs_lifecyclestage_customer_date >= TIMESTAMP '1970-01-01 00:00:00.001') AS cust
  FROM current_contacts WHERE createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999') c,
LATERAL (VALUES ('subscriber', 1, c.n::BIGINT), ('lead', 2, c.lead::BIGINT), ('marketingqualifiedlead', 3, c.mql::BIGINT),
  ('salesqualifiedlead', 4, c.sql_::BIGINT), ('opportunity', 5, c.opp::BIGINT), ('customer', 6, c.cust::BIGINT)) v(stage, stage_order, contact_count)
WHERE c.n > 0)
