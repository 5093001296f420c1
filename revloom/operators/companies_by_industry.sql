-- Companies in industry COMPUTER_SOFTWARE (exact text).
SELECT id, name, industry FROM (SELECT id, timezone('UTC', updated_at) AS updated_at, name, domain, industry, (CASE WHEN regexp_full_match(annualrevenue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(annualrevenue AS DOUBLE) END) AS annualrevenue, (CASE WHEN regexp_full_match(numberofemployees, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(numberofemployees AS DOUBLE) END) AS numberofemployees, hs_owner_id, CASE WHEN regexp_full_match(createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(createdate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(createdate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN createdate ELSE createdate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(createdate, '[0-9]+') THEN make_timestamp(createdate::BIGINT * 1000) END AS createdate, CASE WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lastmodifieddate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lastmodifieddate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lastmodifieddate ELSE hs_lastmodifieddate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]+') THEN make_timestamp(hs_lastmodifieddate::BIGINT * 1000) END AS hs_lastmodifieddate, lifecyclestage, hs_lead_status, country, city, state
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM companies) WHERE rn = 1) WHERE industry = 'COMPUTER_SOFTWARE'
