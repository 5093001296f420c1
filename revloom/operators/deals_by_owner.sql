-- Deals of owner 41000137 created in 2025 (UTC).
SELECT id, hs_owner_id, createdate FROM current_deals WHERE hs_owner_id = '41000137' AND createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
