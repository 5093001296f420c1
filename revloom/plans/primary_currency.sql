-- Won deals of 2025 per currency, the currency with most deals marked primary (ties to the last code).
SELECT currency, deal_count, row_number() OVER (ORDER BY deal_count DESC, currency DESC) = 1 AS is_primary
FROM (SELECT currency, count(*)::BIGINT AS deal_count FROM current_deals WHERE is_closed = true AND is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' GROUP BY currency)
