-- Per owner: emails received in 2025, those answered, and hours to the first reply.
WITH emails AS (
  SELECT id, hs_owner_id, hs_timestamp AS moment, hs_email_direction AS direction FROM current_engagements WHERE activity_type = 'emails' AND hs_timestamp IS NOT NULL
), on_deals AS (
  SELECT DISTINCT from_id AS deal, id, moment, direction FROM associations JOIN emails ON to_id = id WHERE from_type = 'deals' AND to_type = 'emails'
), replies AS (
  SELECT i.id, (epoch_us(min(r.moment)) - epoch_us(any_value(i.moment))) / 3600000000.0 AS hours
  FROM on_deals i JOIN on_deals r ON r.deal = i.deal AND r.direction = 'EMAIL' AND r.moment > i.moment WHERE i.direction = 'INCOMING_EMAIL' GROUP BY ALL
), figures AS (
  SELECT hs_owner_id, count(*) AS inbound_emails, count(hours) AS answered, avg(hours) AS avg_hours, median(hours) AS median_hours
  FROM emails LEFT JOIN replies USING (id)
  WHERE direction = 'INCOMING_EMAIL' AND moment >= TIMESTAMP '2025-01-01' AND moment < TIMESTAMP '2026-01-01' GROUP BY ALL
)
SELECT hs_owner_id, CASE WHEN o.owner_id IS NOT NULL THEN o.full_name ELSE coalesce(nullif(hs_owner_id, ''), 'Unassigned') END AS rep_name,
  inbound_emails, answered, avg_hours, median_hours
FROM figures LEFT JOIN current_owners o ON hs_owner_id = CAST(o.owner_id AS VARCHAR)
