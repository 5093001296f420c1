-- Contacts created in 2025 (UTC).
SELECT id, createdate, lifecyclestage, hs_analytics_source FROM current_contacts WHERE createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
