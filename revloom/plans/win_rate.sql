-- Won, lost and closed counts of 2025 and the win rate in percent to one place.
SELECT won, total_closed - won AS lost, total_closed,
  CASE WHEN total_closed = 0 THEN 0.0 ELSE printf('%.1f', (won / total_closed) * 100)::DOUBLE END AS win_rate
FROM (SELECT count_if(is_won)::BIGINT AS won, count(*)::BIGINT AS total_closed FROM current_deals
      WHERE is_closed = true AND closedate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999')
