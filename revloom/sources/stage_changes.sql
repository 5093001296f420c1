-- Distinct stage changes of deals for reference SQL in DuckDB, with the expected close date typed.
stage_changes AS (
  SELECT DISTINCT deal_id, timezone('UTC', entered_at) AS entered_at, pipeline, stage_id,
    CASE WHEN regexp_full_match(closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(closedate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(closedate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(closedate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN closedate ELSE closedate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(closedate, '[0-9]+') AND closedate::BIGINT <= 9223372036854775 THEN make_timestamp(closedate::BIGINT * 1000) END AS due
  FROM deal_stage_history
)
