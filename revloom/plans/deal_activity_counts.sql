-- Distinct linked activities of each type per deal closed in 2025, and their total.
SELECT d.id, coalesce(c.calls, 0)::BIGINT AS calls, coalesce(c.emails, 0)::BIGINT AS emails,
  coalesce(c.meetings, 0)::BIGINT AS meetings, coalesce(c.notes, 0)::BIGINT AS notes, coalesce(c.tasks, 0)::BIGINT AS tasks,
  (coalesce(c.calls, 0) + coalesce(c.emails, 0) + coalesce(c.meetings, 0) + coalesce(c.notes, 0) + coalesce(c.tasks, 0))::BIGINT AS total_activities
FROM current_deals d LEFT JOIN (
  SELECT from_id, count(DISTINCT to_id) FILTER (WHERE to_type = 'calls') AS calls,
    count(DISTINCT to_id) FILTER (WHERE to_type = 'emails') AS emails, count(DISTINCT to_id) FILTER (WHERE to_type = 'meetings') AS meetings,
    count(DISTINCT to_id) FILTER (WHERE to_type = 'notes') AS notes, count(DISTINCT to_id) FILTER (WHERE to_type = 'tasks') AS tasks
  FROM associations WHERE from_type = 'deals' GROUP BY 1) c ON d.id = c.from_id
WHERE d.is_closed = true AND d.closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
