-- Won revenue of 2025 per calendar month and currency.
SELECT date_trunc('month', closedate) AS close_month, currency, sum(amount::DECIMAL(28,6))::DOUBLE AS revenue,
  count(*)::BIGINT AS deal_count
FROM current_deals WHERE is_closed = true AND is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' GROUP BY 1, 2
