-- Activities of the five types in 2025 (UTC), each type falling back to its modified date only when its main date matches nothing.
period_activities AS (
  SELECT a.activity_type, a.id, a.hs_owner_id,
    CASE WHEN h.activity_type IS NOT NULL THEN a.main ELSE a.hs_lastmodifieddate END AS activity_at,
    h.activity_type IS NULL AS used_fallback
  FROM (SELECT *, CASE WHEN activity_type = 'meetings' THEN hs_meeting_start_time ELSE hs_timestamp END AS main
        FROM current_engagements WHERE activity_type IN ('calls', 'emails', 'meetings', 'notes', 'tasks')) a
  LEFT JOIN (SELECT DISTINCT activity_type FROM current_engagements
             WHERE activity_type IN ('calls', 'emails', 'meetings', 'notes', 'tasks')
               AND (CASE WHEN activity_type = 'meetings' THEN hs_meeting_start_time ELSE hs_timestamp END) BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999') h
    USING (activity_type)
  WHERE (h.activity_type IS NOT NULL AND a.main BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999') OR (h.activity_type IS NULL AND a.hs_lastmodifieddate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999')
)
