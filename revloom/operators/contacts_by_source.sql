-- Contacts from source ORGANIC_SEARCH created in 2025 (UTC).
SELECT id, hs_analytics_source, createdate FROM current_contacts WHERE hs_analytics_source = 'ORGANIC_SEARCH' AND createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
