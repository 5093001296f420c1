-- Deals created in 2025 per month, pipeline and currency: count and value.
SELECT date_trunc('month', createdate) AS create_month, pipeline, currency, count(*)::BIGINT AS deals_created,
  sum(amount::DECIMAL(28,6))::DOUBLE AS created_value
FROM current_deals WHERE createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' GROUP BY 1, 2, 3
