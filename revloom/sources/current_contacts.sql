-- Conformed contacts for reference SQL in DuckDB: current version per key, properties typed.
current_contacts AS (
  SELECT id,
    timezone('UTC', updated_at) AS updated_at,
    email,
    firstname,
    lastname,
    lifecyclestage,
    hs_lead_status,
    hs_owner_id,
    CASE WHEN regexp_full_match(createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(createdate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(createdate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN createdate ELSE createdate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(createdate, '[0-9]+') AND createdate::BIGINT <= 9223372036854775 THEN make_timestamp(createdate::BIGINT * 1000) END AS createdate,
    CASE WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lastmodifieddate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lastmodifieddate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lastmodifieddate ELSE hs_lastmodifieddate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]+') AND hs_lastmodifieddate::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lastmodifieddate::BIGINT * 1000) END AS hs_lastmodifieddate,
    hs_analytics_source,
    hs_analytics_source_data_1,
    hs_analytics_source_data_2,
    CASE WHEN regexp_full_match(hs_lifecyclestage_lead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lifecyclestage_lead_date || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_lead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lifecyclestage_lead_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lifecyclestage_lead_date ELSE hs_lifecyclestage_lead_date || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_lead_date, '[0-9]+') AND hs_lifecyclestage_lead_date::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lifecyclestage_lead_date::BIGINT * 1000) END AS hs_lifecyclestage_lead_date,
    CASE WHEN regexp_full_match(hs_lifecyclestage_marketingqualifiedlead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lifecyclestage_marketingqualifiedlead_date || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_marketingqualifiedlead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lifecyclestage_marketingqualifiedlead_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lifecyclestage_marketingqualifiedlead_date ELSE hs_lifecyclestage_marketingqualifiedlead_date || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_marketingqualifiedlead_date, '[0-9]+') AND hs_lifecyclestage_marketingqualifiedlead_date::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lifecyclestage_marketingqualifiedlead_date::BIGINT * 1000) END AS hs_lifecyclestage_marketingqualifiedlead_date,
    CASE WHEN regexp_full_match(hs_lifecyclestage_salesqualifiedlead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lifecyclestage_salesqualifiedlead_date || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_salesqualifiedlead_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lifecyclestage_salesqualifiedlead_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lifecyclestage_salesqualifiedlead_date ELSE hs_lifecyclestage_salesqualifiedlead_date || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_salesqualifiedlead_date, '[0-9]+') AND hs_lifecyclestage_salesqualifiedlead_date::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lifecyclestage_salesqualifiedlead_date::BIGINT * 1000) END AS hs_lifecyclestage_salesqualifiedlead_date,
    CASE WHEN regexp_full_match(hs_lifecyclestage_opportunity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lifecyclestage_opportunity_date || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_opportunity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lifecyclestage_opportunity_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lifecyclestage_opportunity_date ELSE hs_lifecyclestage_opportunity_date || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_opportunity_date, '[0-9]+') AND hs_lifecyclestage_opportunity_date::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lifecyclestage_opportunity_date::BIGINT * 1000) END AS hs_lifecyclestage_opportunity_date,
    CASE WHEN regexp_full_match(hs_lifecyclestage_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lifecyclestage_customer_date || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lifecyclestage_customer_date, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lifecyclestage_customer_date ELSE hs_lifecyclestage_customer_date || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lifecyclestage_customer_date, '[0-9]+') AND hs_lifecyclestage_customer_date::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lifecyclestage_customer_date::BIGINT * 1000) END AS hs_lifecyclestage_customer_date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM contacts) WHERE rn = 1
)
