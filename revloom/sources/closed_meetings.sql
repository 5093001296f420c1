-- Closed deals of 2025 (UTC) with linked meeting counts and the first credited in-period meeting.
closed_meetings AS (
  SELECT d.id, d.is_won, d.closedate, d.hs_owner_id, d.dealname, d.amount, d.currency,
    coalesce(mc.n, 0)::BIGINT AS meeting_count, fm.first_meeting_at,
    (epoch_us(d.closedate) - epoch_us(fm.first_meeting_at)) / 86400000000.0 AS days_to_close
  FROM current_deals d
  LEFT JOIN (SELECT from_id, count(DISTINCT to_id) AS n FROM associations
             WHERE from_type = 'deals' AND to_type = 'meetings' GROUP BY 1) mc ON d.id = mc.from_id
  LEFT JOIN (
    SELECT c.credit, min(m.activity_at) AS first_meeting_at
    FROM (SELECT l.to_id, max(l.from_id) AS credit
          FROM (SELECT DISTINCT from_id, to_id FROM associations WHERE from_type = 'deals' AND to_type = 'meetings') l
          JOIN (SELECT id FROM current_deals WHERE is_closed = true AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999') cd ON l.from_id = cd.id
          GROUP BY l.to_id) c
    JOIN (SELECT id, activity_at FROM period_activities WHERE activity_type = 'meetings') m ON c.to_id = m.id
    GROUP BY c.credit) fm ON d.id = fm.credit
  WHERE d.is_closed = true AND d.closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
)
