-- Conformed deals for reference SQL in DuckDB: current version per key, properties typed.
current_deals AS (
  SELECT id,
    timezone('UTC', updated_at) AS updated_at,
    dealname,
    coalesce(CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(amount AS DECIMAL(28,6)) END, 0)::DOUBLE AS amount,
    dealstage,
    pipeline,
    CASE WHEN regexp_full_match(closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(closedate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(closedate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN closedate ELSE closedate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(closedate, '[0-9]+') AND closedate::BIGINT <= 9223372036854775 THEN make_timestamp(closedate::BIGINT * 1000) END AS closedate,
    CASE WHEN regexp_full_match(createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(createdate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(createdate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN createdate ELSE createdate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(createdate, '[0-9]+') AND createdate::BIGINT <= 9223372036854775 THEN make_timestamp(createdate::BIGINT * 1000) END AS createdate,
    CASE WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lastmodifieddate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lastmodifieddate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lastmodifieddate ELSE hs_lastmodifieddate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]+') AND hs_lastmodifieddate::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lastmodifieddate::BIGINT * 1000) END AS hs_lastmodifieddate,
    hs_owner_id,
    coalesce(CASE WHEN regexp_full_match(hs_deal_stage_probability, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(hs_deal_stage_probability AS DECIMAL(28,6)) END, 0)::DOUBLE AS hs_deal_stage_probability,
    hs_forecast_category,
    CASE lower(hs_is_closed) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_closed,
    coalesce(lower(hs_is_closed_won) = 'true', false) AS is_won,
    coalesce(nullif(deal_currency_code, ''), 'USD') AS currency,
    coalesce(CASE WHEN regexp_full_match(hs_acv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(hs_acv AS DECIMAL(28,6)) END, 0)::DOUBLE AS hs_acv,
    coalesce(CASE WHEN regexp_full_match(hs_arr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(hs_arr AS DECIMAL(28,6)) END, 0)::DOUBLE AS hs_arr,
    coalesce(CASE WHEN regexp_full_match(hs_mrr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(hs_mrr AS DECIMAL(28,6)) END, 0)::DOUBLE AS hs_mrr,
    coalesce(CASE WHEN regexp_full_match(hs_tcv, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(hs_tcv AS DECIMAL(28,6)) END, 0)::DOUBLE AS hs_tcv,
    closed_lost_reason,
    CASE WHEN regexp_full_match(notes_last_contacted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(notes_last_contacted || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(notes_last_contacted, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(notes_last_contacted, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN notes_last_contacted ELSE notes_last_contacted || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(notes_last_contacted, '[0-9]+') AND notes_last_contacted::BIGINT <= 9223372036854775 THEN make_timestamp(notes_last_contacted::BIGINT * 1000) END AS notes_last_contacted,
    CASE WHEN regexp_full_match(notes_last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(notes_last_updated || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(notes_last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(notes_last_updated, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN notes_last_updated ELSE notes_last_updated || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(notes_last_updated, '[0-9]+') AND notes_last_updated::BIGINT <= 9223372036854775 THEN make_timestamp(notes_last_updated::BIGINT * 1000) END AS notes_last_updated,
    hs_next_step
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM deals) WHERE rn = 1
)
