-- Open pipeline per forecast category (as written) and currency.
SELECT hs_forecast_category, currency, total_value, deal_count, total_value / deal_count AS avg_deal_size
FROM (SELECT hs_forecast_category, currency, sum(amount::DECIMAL(28,6))::DOUBLE AS total_value, count(*)::BIGINT AS deal_count
      FROM current_deals WHERE is_closed = false AND hs_forecast_category IS NOT NULL GROUP BY 1, 2)
