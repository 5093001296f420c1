-- Distinct current activities per type and UTC day of their main date.
SELECT activity_type, CAST(main AS DATE) AS activity_day, count(*)::BIGINT AS activity_count FROM (
  SELECT activity_type, CASE WHEN activity_type = 'meetings' THEN hs_meeting_start_time ELSE hs_timestamp END AS main
  FROM current_engagements) WHERE main IS NOT NULL GROUP BY 1, 2
