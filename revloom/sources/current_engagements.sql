-- Conformed activities for reference SQL in DuckDB: current version per key, properties typed.
current_engagements AS (
  SELECT activity_type,
    id,
    timezone('UTC', updated_at) AS updated_at,
    CASE WHEN regexp_full_match(hs_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_timestamp || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_timestamp, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_timestamp ELSE hs_timestamp || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_timestamp, '[0-9]+') AND hs_timestamp::BIGINT <= 9223372036854775 THEN make_timestamp(hs_timestamp::BIGINT * 1000) END AS hs_timestamp,
    hs_owner_id,
    CASE WHEN regexp_full_match(hs_createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_createdate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_createdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_createdate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_createdate ELSE hs_createdate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_createdate, '[0-9]+') AND hs_createdate::BIGINT <= 9223372036854775 THEN make_timestamp(hs_createdate::BIGINT * 1000) END AS hs_createdate,
    CASE WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_lastmodifieddate || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_lastmodifieddate, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_lastmodifieddate ELSE hs_lastmodifieddate || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_lastmodifieddate, '[0-9]+') AND hs_lastmodifieddate::BIGINT <= 9223372036854775 THEN make_timestamp(hs_lastmodifieddate::BIGINT * 1000) END AS hs_lastmodifieddate,
    hs_call_direction,
    (CASE WHEN regexp_full_match(hs_call_duration, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(hs_call_duration AS DOUBLE) END) AS hs_call_duration,
    hs_call_status,
    hs_email_direction,
    hs_email_status,
    hs_meeting_outcome,
    CASE WHEN regexp_full_match(hs_meeting_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_meeting_start_time || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_meeting_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_meeting_start_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_meeting_start_time ELSE hs_meeting_start_time || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_meeting_start_time, '[0-9]+') AND hs_meeting_start_time::BIGINT <= 9223372036854775 THEN make_timestamp(hs_meeting_start_time::BIGINT * 1000) END AS hs_meeting_start_time,
    CASE WHEN regexp_full_match(hs_meeting_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(hs_meeting_end_time || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_meeting_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(hs_meeting_end_time, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN hs_meeting_end_time ELSE hs_meeting_end_time || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(hs_meeting_end_time, '[0-9]+') AND hs_meeting_end_time::BIGINT <= 9223372036854775 THEN make_timestamp(hs_meeting_end_time::BIGINT * 1000) END AS hs_meeting_end_time,
    hs_task_status,
    hs_task_priority,
    hs_body_preview
  FROM (SELECT *, row_number() OVER (PARTITION BY activity_type, id ORDER BY updated_at DESC) AS rn FROM engagements) WHERE rn = 1
)
