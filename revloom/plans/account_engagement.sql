-- Per company on 15 December 2025: contacts, open deals and distinct activities of its deals.
WITH accounts AS (
  SELECT id, name FROM companies QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), on_company AS (
  SELECT DISTINCT to_id AS company, d.id AS deal, d.is_closed FROM associations JOIN current_deals d ON d.id = from_id WHERE from_type = 'deals' AND to_type = 'companies'
), dated AS (
  SELECT activity_type, id, CASE activity_type WHEN 'meetings' THEN hs_meeting_start_time ELSE hs_timestamp END AS moment FROM current_engagements
), worked AS (
  SELECT DISTINCT company, activity_type, e.id, moment
  FROM on_company JOIN associations a ON a.from_type = 'deals' AND a.from_id = deal JOIN dated e ON e.activity_type = a.to_type AND e.id = a.to_id
  WHERE moment <= TIMESTAMP '2025-12-15'
)
SELECT id, name,
  (SELECT count(DISTINCT from_id) FROM associations WHERE from_type = 'contacts' AND to_type = 'companies' AND to_id = c.id) AS contacts,
  (SELECT count(*) FROM on_company o WHERE o.company = c.id AND is_closed = false) AS open_deals,
  coalesce(w.n, 0) AS activities, coalesce(w.recent, 0) AS recent_activities, w.latest AS last_activity_at
FROM accounts c LEFT JOIN (
  SELECT company, count(*) AS n, count(*) FILTER (moment >= TIMESTAMP '2025-12-15' - INTERVAL 90 DAY) AS recent, max(moment) AS latest FROM worked GROUP BY ALL
) w ON w.company = c.id
