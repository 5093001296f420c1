-- Contacts at lifecycle stage 'lead' created in 2025 (UTC).
SELECT id, lifecyclestage, createdate FROM current_contacts WHERE lifecyclestage = 'lead' AND createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
