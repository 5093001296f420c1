-- Mean won deal size per currency in 2025.
SELECT currency, total_revenue / deal_count AS avg_deal_size, total_revenue, deal_count, row_number() OVER (ORDER BY deal_count DESC, currency DESC) = 1 AS is_primary, CAST(sum(deal_count) OVER () AS BIGINT) AS total_deals
FROM (SELECT currency, sum(amount::DECIMAL(28,6))::DOUBLE AS total_revenue, count(*)::BIGINT AS deal_count
      FROM current_deals WHERE is_closed = true AND is_won AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999' GROUP BY currency)
